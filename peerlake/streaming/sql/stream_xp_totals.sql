WITH flagged AS (
    SELECT c.*,
           EXISTS (FROM reviews WHERE check_id = c.id AND status = 'Success') AS review_success,
           EXISTS (FROM auto_tests WHERE check_id = c.id AND status = 'Success') AS test_success,
           EXISTS (FROM auto_tests WHERE check_id = c.id AND status = 'Failure') AS test_failure
    FROM checks c
),
bests AS (
    SELECT peer, max(xp_amount) AS best
    FROM xp_awards x JOIN flagged f ON f.id = x.check_id JOIN tasks ON title = task
    WHERE peer IS NOT NULL AND xp_amount <= max_xp
      AND review_success AND (test_success OR NOT test_failure)
    GROUP BY peer, task
)
SELECT peer, count(*) AS tasks_done, sum(best)::BIGINT AS xp FROM bests GROUP BY peer
