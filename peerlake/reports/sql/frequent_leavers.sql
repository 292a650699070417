SELECT peer, count(*) AS exits
FROM (SELECT DISTINCT * FROM door_events)
WHERE peer IS NOT NULL AND direction = 2 AND event_date >= DATE '2024-11-26'
GROUP BY peer
HAVING exits > 3
