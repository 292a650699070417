SELECT x.id, check_id, task, xp_amount, max_xp
FROM xp_awards x JOIN checks c ON c.id = x.check_id JOIN tasks ON title = task
WHERE xp_amount > max_xp
