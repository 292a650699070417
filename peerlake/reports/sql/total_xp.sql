SELECT peer, sum(best)::BIGINT AS xp
FROM (
    SELECT peer, task, max(xp_amount) AS best
    FROM xp_awards x JOIN checks c ON c.id = x.check_id
    WHERE xp_amount IS NOT NULL AND task IS NOT NULL AND peer IN (SELECT nickname FROM peers)
    GROUP BY peer, task
)
GROUP BY peer
