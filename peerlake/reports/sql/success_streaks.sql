WITH deciding AS (
    SELECT *
    FROM (
        SELECT 1 AS stage, id, check_id, status, time_us FROM auto_tests
        UNION
        SELECT 2, id, check_id, status, time_us FROM reviews
    )
    WHERE status IN ('Start', 'Success', 'Failure')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY check_id
        ORDER BY stage, list_position(['Failure', 'Success', 'Start'], status), id DESC
    )
),
days AS (
    SELECT check_date, count(*) AS check_count,
           string_agg(if(status = 'Success' AND max_xp > 0 AND 200 * best >= 159 * max_xp, '+', '-'), ''
                      ORDER BY time_us NULLS LAST, c.id) AS marks
    FROM checks c
    JOIN tasks ON title = task
    JOIN deciding d ON d.check_id = c.id
    LEFT JOIN (SELECT check_id, max(xp_amount) AS best FROM xp_awards GROUP BY 1) x ON x.check_id = c.id
    WHERE check_date IS NOT NULL
    GROUP BY check_date
)
SELECT check_date, max(length(run)) AS longest_run, check_count
FROM (SELECT check_date, check_count, unnest(string_split(marks, '-')) AS run FROM days)
GROUP BY check_date, check_count
HAVING longest_run >= 2
