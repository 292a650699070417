WITH assigned AS (
    SELECT check_id, reviewer, peer, task,
           arg_max(status, r.id) FILTER (status <> 'Start') AS verdict
    FROM reviews r JOIN checks c ON c.id = r.check_id
    WHERE reviewer IS NOT NULL AND task IS NOT NULL AND status IN ('Start', 'Success', 'Failure')
    GROUP BY ALL
),
rated AS (SELECT *, avg((verdict = 'Success')::INT) OVER (PARTITION BY task) AS rate FROM assigned)
SELECT reviewer, count(*) AS assignments, count(DISTINCT peer) AS peers_reviewed,
       count(verdict) AS verdicts, count(*) FILTER (verdict = 'Success') AS successes,
       coalesce(sum(rate) FILTER (verdict IS NOT NULL), 0) AS expected_successes
FROM rated
GROUP BY reviewer
