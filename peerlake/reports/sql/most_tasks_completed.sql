SELECT peer, count(*) AS award_count
FROM xp_awards x JOIN checks c ON c.id = x.check_id
WHERE xp_amount IS NOT NULL AND peer IN (SELECT nickname FROM peers)
GROUP BY peer
QUALIFY award_count = max(award_count) OVER ()
