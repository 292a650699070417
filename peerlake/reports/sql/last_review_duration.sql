WITH events AS (
    SELECT r.*, check_date,
           max(time_us) FILTER (status IN ('Success', 'Failure')) OVER (PARTITION BY check_id)
           - min(time_us) FILTER (status = 'Start') OVER (PARTITION BY check_id) AS span,
           (span % 86400000000 + 86400000000) % 86400000000 AS duration_us
    FROM reviews r JOIN checks c ON c.id = r.check_id
)
(
    SELECT 'latest' AS reading, check_id, duration_us
    FROM events
    ORDER BY check_date DESC NULLS FIRST, time_us DESC NULLS FIRST, id DESC
    LIMIT 1
)
UNION ALL
(
    SELECT 'latest_finished', check_id, duration_us
    FROM events
    WHERE status IN ('Success', 'Failure')
      AND check_date IS NOT NULL AND time_us IS NOT NULL AND duration_us IS NOT NULL
    ORDER BY check_date DESC, time_us DESC, id DESC
    LIMIT 1
)
