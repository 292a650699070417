WITH mentions (table_name, id, column_name, parent, missing_value) AS (
    SELECT 'checks', id, 'peer', 'peers', peer FROM checks
    UNION SELECT 'checks', id, 'task', 'tasks', task FROM checks
    UNION SELECT 'reviews', id, 'check_id', 'checks', check_id::VARCHAR FROM reviews
    UNION SELECT 'reviews', id, 'reviewer', 'peers', reviewer FROM reviews
    UNION SELECT 'auto_tests', id, 'check_id', 'checks', check_id::VARCHAR FROM auto_tests
    UNION SELECT 'points_ledger', id, 'reviewer', 'peers', reviewer FROM points_ledger
    UNION SELECT 'points_ledger', id, 'reviewed', 'peers', reviewed FROM points_ledger
    UNION SELECT 'friends', id, 'peer1', 'peers', peer1 FROM friends
    UNION SELECT 'friends', id, 'peer2', 'peers', peer2 FROM friends
    UNION SELECT 'recommendations', id, 'peer', 'peers', peer FROM recommendations
    UNION SELECT 'recommendations', id, 'recommended_peer', 'peers', recommended_peer FROM recommendations
    UNION SELECT 'xp_awards', id, 'check_id', 'checks', check_id::VARCHAR FROM xp_awards
    UNION SELECT 'door_events', id, 'peer', 'peers', peer FROM door_events
),
known (parent, missing_value) AS (
    SELECT 'peers', nickname FROM peers
    UNION SELECT 'tasks', title FROM tasks
    UNION SELECT 'checks', id::VARCHAR FROM checks
)
SELECT table_name, id, column_name, missing_value
FROM mentions ANTI JOIN known USING (parent, missing_value)
WHERE missing_value IS NOT NULL
