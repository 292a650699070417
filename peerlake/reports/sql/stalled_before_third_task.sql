WITH completed AS (SELECT peer, task FROM checks WHERE id IN (SELECT check_id FROM xp_awards)),
stalled AS (
    SELECT nickname AS peer FROM peers
    INTERSECT SELECT peer FROM completed WHERE task = 'C1_ByteKit'
    INTERSECT SELECT peer FROM completed WHERE task = 'C2_TextSlicer'
    EXCEPT SELECT peer FROM completed WHERE task = 'C3_RingBuffer'
)
SELECT peer, count(id) AS attempts, max(check_date) AS last_attempt
FROM stalled LEFT JOIN (FROM checks WHERE task = 'C3_RingBuffer') USING (peer)
GROUP BY peer
