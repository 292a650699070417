SELECT DISTINCT id, check_id, status
FROM auto_tests t
WHERE check_id IS NOT NULL
  AND NOT EXISTS (FROM reviews r WHERE r.check_id = t.check_id AND r.status = 'Success')
