SELECT peer, count(*) AS early_entries, count(DISTINCT event_date) AS early_days
FROM (SELECT DISTINCT * FROM door_events)
WHERE peer IS NOT NULL AND direction = 1 AND time_us < 43200000000
GROUP BY peer
HAVING early_entries >= 3
