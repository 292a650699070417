SELECT check_date, task, count(*) AS check_count
FROM checks
WHERE task IS NOT NULL
GROUP BY check_date, task
QUALIFY check_count = max(check_count) OVER (PARTITION BY check_date)
