WITH deciding AS (
    SELECT *
    FROM (
        SELECT 1 AS stage, id, check_id, status, time_us FROM auto_tests
        UNION
        SELECT 2, id, check_id, status, time_us FROM reviews
    )
    WHERE status IS NULL OR status IN ('Start', 'Success', 'Failure')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY check_id
        ORDER BY stage, list_position(['Failure', 'Success', 'Start'], status) NULLS FIRST, id DESC
    )
),
days AS (
    SELECT check_date,
           list(if(100 * xp_amount / nullif(max_xp, 0) >= 79.5, coalesce(status, ''), 'Failure')
                ORDER BY time_us NULLS LAST, c.id, x.id) AS entries
    FROM checks c
    JOIN tasks ON title = task
    JOIN deciding d ON d.check_id = c.id
    LEFT JOIN xp_awards x ON x.check_id = c.id
    GROUP BY check_date
)
SELECT check_date FROM days WHERE entries[1] IN ('Success', 'Start') AND entries[2] = entries[1]
