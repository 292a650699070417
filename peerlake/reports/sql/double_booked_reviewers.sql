WITH sittings AS (
    SELECT check_id, reviewer, check_date,
           min(time_us) FILTER (status = 'Start') AS start_us,
           max(time_us) FILTER (status IN ('Success', 'Failure')) AS end_us
    FROM reviews r JOIN checks c ON c.id = r.check_id
    GROUP BY check_id, reviewer, check_date
    HAVING end_us > start_us
)
SELECT a.*, count(*) AS overlap_count
FROM sittings a
JOIN sittings b ON a.reviewer = b.reviewer AND a.check_date = b.check_date
WHERE a.check_id <> b.check_id AND a.start_us < b.end_us AND b.start_us < a.end_us
GROUP BY ALL
