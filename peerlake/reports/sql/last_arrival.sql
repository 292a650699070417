SELECT DISTINCT id, peer, event_date, time_us
FROM door_events
WHERE direction = 1 AND peer IS NOT NULL
QUALIFY time_us = max(time_us) FILTER (event_date = DATE '2024-11-29') OVER ()
