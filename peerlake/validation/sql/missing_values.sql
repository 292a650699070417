SELECT 'checks' AS table_name, id, 'peer' AS column_name FROM checks WHERE peer IS NULL
UNION SELECT 'checks', id, 'task' FROM checks WHERE task IS NULL
UNION SELECT 'reviews', id, 'check_id' FROM reviews WHERE check_id IS NULL
UNION SELECT 'reviews', id, 'reviewer' FROM reviews WHERE reviewer IS NULL
UNION SELECT 'auto_tests', id, 'check_id' FROM auto_tests WHERE check_id IS NULL
UNION SELECT 'points_ledger', id, 'reviewer' FROM points_ledger WHERE reviewer IS NULL
UNION SELECT 'points_ledger', id, 'reviewed' FROM points_ledger WHERE reviewed IS NULL
UNION SELECT 'friends', id, 'peer1' FROM friends WHERE peer1 IS NULL
UNION SELECT 'friends', id, 'peer2' FROM friends WHERE peer2 IS NULL
UNION SELECT 'recommendations', id, 'peer' FROM recommendations WHERE peer IS NULL
UNION SELECT 'recommendations', id, 'recommended_peer' FROM recommendations WHERE recommended_peer IS NULL
UNION SELECT 'xp_awards', id, 'check_id' FROM xp_awards WHERE check_id IS NULL
UNION SELECT 'xp_awards', id, 'xp_amount' FROM xp_awards WHERE xp_amount IS NULL
UNION SELECT 'door_events', id, 'peer' FROM door_events WHERE peer IS NULL
