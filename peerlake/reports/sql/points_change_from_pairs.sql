SELECT a.reviewer AS peer, sum(a.points - b.points)::BIGINT AS points_change
FROM points_ledger a
JOIN points_ledger b ON a.reviewer = b.reviewed AND a.reviewed = b.reviewer
GROUP BY a.reviewer
