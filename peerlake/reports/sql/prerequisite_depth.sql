WITH RECURSIVE walks AS (
    SELECT title, parent_task AS next, [title] AS seen FROM tasks
    UNION ALL
    SELECT w.title, t.parent_task, list_append(seen, t.title)
    FROM walks w JOIN tasks t ON t.title = w.next
    WHERE NOT list_contains(seen, t.title)
)
SELECT title, len(seen) - 1 AS prev_count FROM walks WHERE next IS NULL
