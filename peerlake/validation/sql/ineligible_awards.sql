WITH flagged AS (
    SELECT c.*,
           EXISTS (FROM reviews WHERE check_id = c.id AND status = 'Success') AS review_success,
           EXISTS (FROM auto_tests WHERE check_id = c.id AND status = 'Success') AS test_success,
           EXISTS (FROM auto_tests WHERE check_id = c.id AND status = 'Failure') AS test_failure
    FROM checks c
)
SELECT x.id, check_id,
       CASE
           WHEN f.id IS NULL THEN 'unknown_check'
           WHEN NOT review_success THEN 'no_review_success'
           WHEN test_failure AND NOT test_success THEN 'auto_test_failed'
       END AS reason
FROM xp_awards x LEFT JOIN flagged f ON f.id = x.check_id
WHERE check_id IS NOT NULL AND reason IS NOT NULL
