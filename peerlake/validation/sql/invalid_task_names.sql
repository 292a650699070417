SELECT *
FROM (
    SELECT title, 'title' AS column_name, title AS bad_name FROM tasks
    UNION ALL
    SELECT title, 'parent_task', parent_task FROM tasks
)
WHERE NOT regexp_matches(bad_name, '(?s)^(C|CPP|A|DO|SQL)._')
