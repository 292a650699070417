SELECT check_count, award_count,
       round(100 * award_count / nullif(check_count, 0))::BIGINT AS successful_pct,
       round(100 * (check_count - award_count) / nullif(check_count, 0))::BIGINT AS unsuccessful_pct
FROM (
    SELECT (SELECT count(*) FROM checks) AS check_count, (SELECT count(*) FROM xp_awards) AS award_count
)
