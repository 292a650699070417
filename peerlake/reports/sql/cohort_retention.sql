WITH active AS (
    SELECT peer, month, min(month) OVER (PARTITION BY peer) AS cohort_month
    FROM (
        SELECT peer, date_trunc('month', check_date)::DATE AS month FROM checks
        UNION
        SELECT peer, date_trunc('month', event_date)::DATE FROM door_events
    )
    WHERE month IS NOT NULL AND peer IN (SELECT nickname FROM peers)
),
sizes AS (SELECT cohort_month, count(DISTINCT peer) AS cohort_size FROM active GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since,
       count(*) AS active_peers, cohort_size, active_peers / cohort_size AS retention
FROM active JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
