SELECT table_name, row_key, count(*) AS occurrences
FROM (
    SELECT 'peers' AS table_name, nickname AS row_key FROM peers
    UNION ALL SELECT 'tasks', title FROM tasks
    UNION ALL SELECT 'checks', id::VARCHAR FROM checks
    UNION ALL SELECT 'reviews', id::VARCHAR FROM reviews
    UNION ALL SELECT 'auto_tests', id::VARCHAR FROM auto_tests
    UNION ALL SELECT 'points_ledger', id::VARCHAR FROM points_ledger
    UNION ALL SELECT 'friends', id::VARCHAR FROM friends
    UNION ALL SELECT 'recommendations', id::VARCHAR FROM recommendations
    UNION ALL SELECT 'xp_awards', id::VARCHAR FROM xp_awards
    UNION ALL SELECT 'door_events', id::VARCHAR FROM door_events
)
GROUP BY table_name, row_key
HAVING row_key IS NULL OR occurrences > 1
