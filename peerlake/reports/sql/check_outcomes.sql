WITH flagged AS (
    SELECT c.*,
           EXISTS (FROM reviews WHERE check_id = c.id AND status = 'Success') AS review_success,
           EXISTS (FROM auto_tests WHERE check_id = c.id AND status = 'Success') AS test_success,
           EXISTS (FROM auto_tests WHERE check_id = c.id AND status = 'Failure') AS test_failure
    FROM checks c
)
SELECT c.id AS check_id, peer, task, check_date,
       CASE
           WHEN review_success AND test_failure AND NOT test_success THEN 'failed_auto_test'
           WHEN review_success THEN 'passed'
           WHEN EXISTS (FROM reviews r WHERE r.check_id = c.id AND status = 'Failure') THEN 'failed_review'
           WHEN EXISTS (FROM reviews r WHERE r.check_id = c.id AND status = 'Start') THEN 'in_review'
           ELSE 'not_started'
       END AS outcome,
       CASE WHEN span >= 0 THEN span END AS review_us,
       (SELECT max(xp_amount) FROM xp_awards x WHERE x.check_id = c.id) AS best_xp
FROM flagged c
LEFT JOIN (
    SELECT check_id AS id,
           max(time_us) FILTER (status IN ('Success', 'Failure'))
           - min(time_us) FILTER (status = 'Start') AS span
    FROM reviews
    GROUP BY check_id
) USING (id)
