SELECT check_id, reviewer,
       min(time_us) FILTER (status = 'Start') AS start_us,
       last(status ORDER BY time_us, id) FILTER (status <> 'Start') AS verdict,
       max(time_us) FILTER (status <> 'Start') AS verdict_us,
       CASE WHEN verdict_us > start_us THEN verdict_us - start_us END AS duration_us
FROM reviews
WHERE check_id IS NOT NULL AND reviewer IS NOT NULL AND time_us IS NOT NULL
  AND status IN ('Start', 'Success', 'Failure')
GROUP BY check_id, reviewer
