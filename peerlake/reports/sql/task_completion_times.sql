WITH dated AS (
    SELECT * FROM checks WHERE peer IS NOT NULL AND check_date IS NOT NULL
), firsts AS (
    SELECT peer, task, min(check_date) AS first_try,
           min(check_date) FILTER (WHERE id IN (SELECT check_id FROM xp_awards)) AS first_pass
    FROM dated
    GROUP BY peer, task
), starters AS (
    SELECT f.task, f.first_pass - f.first_try AS days,
           nullif(count(DISTINCT d.check_date) FILTER (WHERE d.check_date <= f.first_pass), 0) AS tries
    FROM firsts f JOIN dated d USING (peer, task)
    GROUP BY f.peer, f.task, f.first_pass, f.first_try
)
SELECT t.title AS task, count(s.task) AS starters, count(s.days) AS completers,
       count(*) FILTER (WHERE s.tries = 1) AS first_try, avg(s.tries) AS mean_attempts,
       list_sort(list(s.days))[(count(s.days) + 1) // 2] AS median_days,
       list_sort(list(s.days))[(9 * count(s.days) + 9) // 10] AS p90_days
FROM tasks t LEFT JOIN starters s ON s.task = t.title
GROUP BY t.title
