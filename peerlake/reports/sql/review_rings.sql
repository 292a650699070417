WITH passed AS (
    SELECT DISTINCT r.reviewer AS giver, c.peer AS taker
    FROM reviews r JOIN checks c ON c.id = r.check_id
    WHERE r.status = 'Success' AND r.reviewer <> c.peer
), rings AS (
    SELECT list_sort([x.giver, x.taker]) AS names
    FROM passed x JOIN passed y ON y.giver = x.taker AND y.taker = x.giver
    UNION
    SELECT list_sort([x.giver, y.giver, z.giver])
    FROM passed x
    JOIN passed y ON y.giver = x.taker
    JOIN passed z ON z.giver = y.taker AND z.taker = x.giver
)
SELECT peer,
       count(*) FILTER (WHERE len(names) = 2) AS rings_of_two,
       count(*) FILTER (WHERE len(names) = 3) AS rings_of_three,
       len(list_distinct(flatten(list(names)))) - 1 AS partners
FROM (SELECT unnest(names) AS peer, names FROM rings)
GROUP BY peer
