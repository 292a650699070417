SELECT peer1 AS peer, count(*) AS friends_count,
       row_number() OVER (ORDER BY friends_count DESC, peer1) AS place
FROM friends
WHERE peer2 IS NOT NULL AND peer1 IN (SELECT nickname FROM peers)
GROUP BY peer1
QUALIFY place <= 4
