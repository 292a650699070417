SELECT peer1 AS peer, count(*) AS friends_count,
       row_number() OVER (ORDER BY friends_count DESC, peer1) AS place
FROM (SELECT peer1, peer2 FROM friends UNION SELECT peer2, peer1 FROM friends)
WHERE peer1 <> peer2 AND peer1 IN (SELECT nickname FROM peers)
GROUP BY peer1
QUALIFY place <= 4
