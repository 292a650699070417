SELECT peer1 AS peer, recommended_peer, count(DISTINCT peer2) AS votes
FROM (SELECT peer1, peer2 FROM friends UNION SELECT peer2, peer1 FROM friends)
JOIN recommendations r ON r.peer = peer2
WHERE peer1 <> peer2 AND recommended_peer <> peer1 AND peer1 IN (SELECT nickname FROM peers)
GROUP BY peer1, recommended_peer
QUALIFY row_number() OVER (PARTITION BY peer1 ORDER BY votes DESC, recommended_peer) = 1
