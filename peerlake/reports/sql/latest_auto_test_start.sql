SELECT peer, task, t.id AS auto_test_id, check_id, time_us
FROM auto_tests t JOIN checks c ON c.id = t.check_id
WHERE status = 'Start' AND peer IS NOT NULL AND task IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY peer, task ORDER BY t.id DESC) = 1
