SELECT peer, min(time_us) AS arrival_us
FROM door_events
WHERE direction = 1 AND peer IS NOT NULL AND event_date = DATE '2024-11-29'
GROUP BY peer
QUALIFY arrival_us = max(arrival_us) OVER ()
