WITH bests AS (
    SELECT peer, max(xp_amount) AS best
    FROM xp_awards x JOIN checks c ON c.id = x.check_id
    WHERE task IS NOT NULL
    GROUP BY peer, task
),
links AS (SELECT peer1, peer2 FROM friends UNION SELECT peer2, peer1 FROM friends),
entries AS (SELECT DISTINCT peer, event_date FROM door_events WHERE direction = 1)
SELECT nickname AS peer,
       (SELECT count(*) FROM checks c WHERE c.peer = nickname) AS attempts,
       (SELECT coalesce(sum(best), 0) FROM bests b WHERE b.peer = nickname)::BIGINT AS xp,
       (SELECT count(DISTINCT check_id) FROM reviews
        WHERE reviewer = nickname AND status = 'Start') AS checks_reviewed,
       (SELECT count(*) FROM links WHERE peer1 = nickname AND peer2 <> peer1) AS friend_count,
       (SELECT count(DISTINCT r.peer) FROM recommendations r
        WHERE recommended_peer = nickname AND r.peer <> recommended_peer) AS recommended_by,
       (SELECT count(event_date) FROM entries e WHERE e.peer = nickname) AS campus_days,
       (SELECT max(event_date) FROM entries e WHERE e.peer = nickname) AS last_on_campus
FROM peers
