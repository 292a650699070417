SELECT peer1 AS peer, recommended_peer, count(*) AS votes
FROM friends JOIN recommendations r ON r.peer = peer2
WHERE recommended_peer <> peer1 AND peer1 IN (SELECT nickname FROM peers)
GROUP BY peer1, recommended_peer
QUALIFY row_number() OVER (PARTITION BY peer1 ORDER BY votes DESC, recommended_peer) = 1
