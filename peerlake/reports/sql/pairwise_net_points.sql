SELECT a.reviewer AS peer1, a.reviewed AS peer2, a.points - b.points AS net_points
FROM points_ledger a
JOIN points_ledger b ON a.reviewer = b.reviewed AND a.reviewed = b.reviewer
