SELECT peer
FROM (SELECT DISTINCT * FROM door_events)
WHERE event_date = DATE '2024-11-28' AND peer IS NOT NULL AND direction IS NOT NULL
GROUP BY peer
HAVING count(*) = 2
