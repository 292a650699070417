SELECT 'reviews' AS table_name, id, status AS bad_value
FROM reviews
WHERE status NOT IN ('Start', 'Success', 'Failure')
UNION SELECT 'auto_tests', id, status FROM auto_tests WHERE status NOT IN ('Start', 'Success', 'Failure')
UNION SELECT 'door_events', id, direction::VARCHAR FROM door_events WHERE direction NOT IN (1, 2)
