SELECT DISTINCT table_name, id, min(id) OVER (PARTITION BY table_name, members) AS first_id
FROM (
    SELECT 'checks' AS table_name, id, [peer, task, check_date::VARCHAR] AS members FROM checks
    UNION ALL SELECT 'reviews', id, [check_id::VARCHAR, reviewer, status, time_us::VARCHAR] FROM reviews
    UNION ALL SELECT 'auto_tests', id, [check_id::VARCHAR, status, time_us::VARCHAR] FROM auto_tests
    UNION ALL SELECT 'xp_awards', id, [check_id::VARCHAR, xp_amount::VARCHAR] FROM xp_awards
)
WHERE list_count(members) = len(members)
QUALIFY id > first_id
