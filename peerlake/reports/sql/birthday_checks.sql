SELECT count(*) FILTER ('Success' IN (r.status, t.status)) AS success_rows,
       count(*) FILTER ('Failure' IN (r.status, t.status)) AS failure_rows,
       round(100 * success_rows / (SELECT nullif(count(*), 0) FROM peers))::BIGINT AS successful_pct,
       round(100 * failure_rows / (SELECT nullif(count(*), 0) FROM peers))::BIGINT AS unsuccessful_pct
FROM checks c
JOIN peers p ON p.nickname = c.peer AND strftime(birthday, '%m-%d') = strftime(check_date, '%m-%d')
JOIN (SELECT DISTINCT * FROM reviews) r ON r.check_id = c.id
LEFT JOIN (SELECT DISTINCT * FROM auto_tests) t ON t.check_id = c.id
