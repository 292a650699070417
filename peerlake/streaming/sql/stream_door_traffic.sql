SELECT event_date, (time_us // 3600000000)::INT AS hour_of_day,
       count(*) FILTER (direction = 1) AS entries, count(*) FILTER (direction = 2) AS exits
FROM (SELECT DISTINCT * FROM door_events)
WHERE event_date IS NOT NULL AND time_us >= 0 AND time_us < 86400000000 AND direction IN (1, 2)
GROUP BY 1, 2
