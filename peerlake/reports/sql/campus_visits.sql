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
)
SELECT *, row_number() OVER stay AS visit_no, entry_us - lag(exit_us) OVER stay AS break_us
FROM visits
WINDOW stay AS (PARTITION BY peer, event_date ORDER BY entry_us, entry_id)
