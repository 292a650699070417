WITH booked AS (
    SELECT reviewer, reviewed, count(*) AS n, sum(points) AS total FROM points_ledger GROUP BY ALL
),
started AS (
    SELECT r.reviewer, c.peer AS reviewed, count(DISTINCT r.id) AS starts
    FROM reviews r JOIN checks c ON c.id = r.check_id
    WHERE r.status = 'Start'
    GROUP BY ALL
)
SELECT reviewer, reviewed, coalesce(n, 0) AS ledger_rows,
       coalesce(total, 0)::BIGINT AS ledger_points, coalesce(starts, 0) AS review_starts
FROM booked FULL JOIN started USING (reviewer, reviewed)
WHERE reviewer IS NOT NULL AND reviewed IS NOT NULL AND ledger_points <> review_starts
