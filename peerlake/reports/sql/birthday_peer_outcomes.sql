WITH flagged AS (
    SELECT c.*,
           EXISTS (FROM reviews WHERE check_id = c.id AND status = 'Success') AS review_success,
           EXISTS (FROM auto_tests WHERE check_id = c.id AND status = 'Success') AS test_success,
           EXISTS (FROM auto_tests WHERE check_id = c.id AND status = 'Failure') AS test_failure
    FROM checks c
),
on_birthdays AS (
    SELECT peer, review_success AND (test_success OR NOT test_failure) AS passed,
           test_failure OR EXISTS (FROM reviews WHERE check_id = f.id AND status = 'Failure') AS failure
    FROM flagged f
    JOIN peers ON nickname = peer AND strftime(birthday, '%m-%d') = strftime(check_date, '%m-%d')
)
SELECT count(DISTINCT peer) FILTER (passed) AS passed_peers,
       count(DISTINCT peer) FILTER (failure AND NOT passed) AS failed_peers,
       round(100 * passed_peers / (SELECT nullif(count(*), 0) FROM peers))::BIGINT AS passed_pct,
       round(100 * failed_peers / (SELECT nullif(count(*), 0) FROM peers))::BIGINT AS failed_pct
FROM on_birthdays
