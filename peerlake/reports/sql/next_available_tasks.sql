WITH completed AS (SELECT DISTINCT peer, task FROM checks WHERE id IN (SELECT check_id FROM xp_awards)),
available AS (
    SELECT nickname AS peer, unnest((SELECT list(title) FROM tasks WHERE parent_task IS NULL)) AS task
    FROM peers
    UNION
    SELECT peer, title FROM completed JOIN tasks ON parent_task = task JOIN peers ON nickname = peer
    EXCEPT
    SELECT peer, task FROM completed
)
SELECT peer, task, count(id) AS attempts
FROM available LEFT JOIN checks USING (peer, task)
GROUP BY peer, task
