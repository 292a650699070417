WITH swipes AS (
    SELECT DISTINCT * FROM door_events
    WHERE peer IS NOT NULL AND event_date IS NOT NULL AND time_us IS NOT NULL AND direction IN (1, 2)
),
visits AS (
    SELECT id AS entry_id, lead(id) OVER day AS exit_id, peer, event_date,
           time_us AS entry_us, lead(time_us) OVER day AS exit_us
    FROM swipes
    WINDOW day AS (PARTITION BY peer, event_date ORDER BY time_us, id)
    QUALIFY direction = 1 AND lead(direction) OVER day = 2
),
levels AS (
    SELECT *, sum(change) OVER (PARTITION BY event_date ORDER BY time_us) AS inside
    FROM (
        SELECT event_date, peer, unnest([entry_us, exit_us]) AS time_us, unnest([1, -1]) AS change
        FROM visits
        WHERE exit_us > entry_us
    )
)
SELECT event_date, max(inside)::BIGINT AS peak_inside,
       first(time_us ORDER BY inside DESC, time_us) AS peak_time_us, count(DISTINCT peer) AS visitors
FROM levels
GROUP BY event_date
