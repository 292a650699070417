WITH attempts AS (
    SELECT peer, task, c.id AS check_id, x.id AS award_id
    FROM checks c LEFT JOIN xp_awards x ON x.check_id = c.id
    WHERE peer IN (SELECT nickname FROM peers)
)
SELECT peer, a.award_id AS award1_id, b.award_id AS award2_id, c.check_id AS open_check_id
FROM (FROM attempts WHERE task = 'C1_ByteKit' AND award_id IS NOT NULL) a
JOIN (FROM attempts WHERE task = 'C2_TextSlicer' AND award_id IS NOT NULL) b USING (peer)
JOIN (FROM attempts WHERE task = 'C3_RingBuffer' AND award_id IS NULL) c USING (peer)
