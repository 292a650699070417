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
starts AS (
    SELECT r.id AS review_id, check_id, c.peer, reviewer,
           EXISTS (FROM visits v WHERE v.peer = c.peer AND event_date = check_date
                   AND r.time_us BETWEEN entry_us AND exit_us) AS peer_present,
           EXISTS (FROM visits v WHERE v.peer = reviewer AND event_date = check_date
                   AND r.time_us BETWEEN entry_us AND exit_us) AS reviewer_present
    FROM (SELECT DISTINCT * FROM reviews) r JOIN checks c ON c.id = r.check_id
    WHERE status = 'Start' AND reviewer IS NOT NULL AND time_us IS NOT NULL
      AND c.peer IS NOT NULL AND check_date IS NOT NULL
)
SELECT * FROM starts WHERE NOT (peer_present AND reviewer_present)
