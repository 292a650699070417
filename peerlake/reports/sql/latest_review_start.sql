SELECT peer, reviewer, task, r.id AS review_id, check_id, time_us
FROM reviews r JOIN checks c ON c.id = r.check_id
WHERE status = 'Start' AND peer IS NOT NULL AND reviewer IS NOT NULL AND task IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY peer, reviewer, task ORDER BY r.id DESC) = 1
