WITH blocks AS (
    SELECT title, regexp_extract(title, '(?s)^(C|CPP|A|DO|SQL)._', 1) AS block,
           count(*) OVER (PARTITION BY block) AS size
    FROM tasks
),
passes AS (
    SELECT peer, task, min(check_date) AS first_pass
    FROM checks
    WHERE peer IS NOT NULL AND id IN (SELECT check_id FROM xp_awards)
    GROUP BY peer, task
)
SELECT peer, block, first(first_pass ORDER BY first_pass DESC NULLS FIRST) AS finished_on
FROM passes JOIN blocks ON title = task
WHERE block <> ''
GROUP BY peer, block, size
HAVING count(*) = size
