WITH RECURSIVE walks AS (
    SELECT title, parent_task AS next, [title] AS seen FROM tasks
    UNION ALL
    SELECT w.title, t.parent_task, list_append(seen, t.title)
    FROM walks w JOIN tasks t ON t.title = w.next
    WHERE NOT list_contains(seen, t.title)
)
SELECT title, 'missing_parent' AS defect, next AS culprit
FROM walks
WHERE next NOT IN (SELECT title FROM tasks)
UNION ALL
SELECT title, if(next = title, 'in_cycle', 'behind_cycle'), list_min(seen[list_position(seen, next):])
FROM walks
WHERE list_contains(seen, next)
