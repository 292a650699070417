WITH RECURSIVE walks AS (
    SELECT title, title AS ancestor, parent_task AS next, [title] AS seen FROM tasks
    UNION ALL
    SELECT w.title, t.title, t.parent_task, list_append(seen, t.title)
    FROM walks w JOIN tasks t ON t.title = w.next
    WHERE NOT list_contains(seen, t.title)
),
passes AS (SELECT * FROM checks WHERE id IN (SELECT check_id FROM xp_awards))
SELECT c.id AS check_id, c.peer, c.task, count(*) AS unmet_count,
       arg_min(ancestor, len(seen)) AS nearest_unmet
FROM checks c JOIN walks ON title = c.task AND ancestor <> title
WHERE c.peer IS NOT NULL AND c.check_date IS NOT NULL
  AND NOT EXISTS (FROM passes p WHERE p.peer = c.peer AND p.task = ancestor AND p.check_date <= c.check_date)
GROUP BY ALL
