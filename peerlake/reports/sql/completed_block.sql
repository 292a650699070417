WITH sizes AS (SELECT count(*) AS size FROM tasks GROUP BY regexp_extract(title, '(?s)^(C|CPP|A|DO|SQL)._', 1)),
qualified AS (
    SELECT peer
    FROM xp_awards x JOIN checks c ON c.id = x.check_id
    GROUP BY peer, coalesce(regexp_extract(task, '(?s)^(C|CPP|A|DO|SQL)._', 1), '')
    HAVING count(*) IN (SELECT size FROM sizes)
)
SELECT DISTINCT peer, check_date
FROM checks
WHERE peer IN (SELECT peer FROM qualified)
  AND check_date IS NOT DISTINCT FROM (SELECT check_date FROM checks ORDER BY 1 DESC NULLS FIRST LIMIT 1)
