SELECT reviewer, peer AS reviewed, count(DISTINCT r.id) AS points
FROM reviews r JOIN checks c ON c.id = r.check_id
WHERE status = 'Start' AND reviewer IS NOT NULL AND peer IS NOT NULL
GROUP BY reviewer, peer
