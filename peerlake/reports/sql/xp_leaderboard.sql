WITH bests AS (
    SELECT peer, task, max(xp_amount) AS best
    FROM xp_awards x JOIN checks c ON c.id = x.check_id
    WHERE xp_amount IS NOT NULL AND task IS NOT NULL
    GROUP BY peer, task
)
SELECT nickname AS peer, count(best) AS tasks_done, coalesce(sum(best), 0)::BIGINT AS xp,
       rank() OVER (ORDER BY xp DESC) AS xp_rank, rank() OVER (ORDER BY tasks_done DESC) AS tasks_rank
FROM peers LEFT JOIN bests ON bests.peer = nickname
GROUP BY nickname
