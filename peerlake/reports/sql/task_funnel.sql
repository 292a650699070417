WITH flagged AS (
    SELECT c.*,
           EXISTS (FROM reviews WHERE check_id = c.id AND status = 'Success') AS review_success,
           EXISTS (FROM auto_tests WHERE check_id = c.id AND status = 'Success') AS test_success,
           EXISTS (FROM auto_tests WHERE check_id = c.id AND status = 'Failure') AS test_failure
    FROM checks c
),
attempts AS (
    SELECT *, review_success AND (test_success OR NOT test_failure) AS has_passed,
           EXISTS (FROM xp_awards WHERE check_id = f.id) AS has_award
    FROM flagged f
    WHERE task IN (SELECT title FROM tasks)
),
labelled AS (
    SELECT 'task' AS grain, task AS label, * FROM attempts
    UNION ALL
    SELECT 'block', coalesce(nullif(regexp_extract(task, '(?s)^(C|CPP|A|DO|SQL)._', 1), ''), 'other'), *
    FROM attempts
    UNION ALL
    SELECT 'all', 'all', * FROM attempts
)
SELECT grain, label, count(*) AS attempts, count(DISTINCT peer) AS peer_count,
       count(*) FILTER (review_success) AS review_passed, count(*) FILTER (has_passed) AS passed,
       count(*) FILTER (has_passed AND has_award) AS awarded
FROM labelled
GROUP BY grain, label
