SELECT task,
       CASE
           WHEN reviewer = peer THEN 'self'
           WHEN EXISTS (FROM friends WHERE peer1 = peer AND peer2 = reviewer)
             OR EXISTS (FROM friends WHERE peer2 = peer AND peer1 = reviewer) THEN 'friend'
           ELSE 'other'
       END AS relation,
       count(*) AS verdicts, count(*) FILTER (status = 'Success') AS successes,
       successes / verdicts AS success_rate
FROM (SELECT DISTINCT * FROM reviews) r JOIN checks c ON c.id = r.check_id
WHERE status IN ('Success', 'Failure') AND reviewer IS NOT NULL AND peer IS NOT NULL AND task IS NOT NULL
GROUP BY 1, 2
