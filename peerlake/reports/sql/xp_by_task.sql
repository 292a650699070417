SELECT x.id AS award_id, peer, task, xp_amount AS xp
FROM xp_awards x JOIN checks c ON c.id = x.check_id
WHERE peer IN (SELECT nickname FROM peers) AND task IN (SELECT title FROM tasks)
