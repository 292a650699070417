SELECT nickname AS peer,
       (SELECT coalesce(sum(points), 0) FROM points_ledger WHERE reviewer = nickname)::BIGINT AS earned,
       (SELECT coalesce(sum(points), 0) FROM points_ledger WHERE reviewed = nickname)::BIGINT AS paid,
       (SELECT coalesce(sum(points * (if(reviewer = nickname, 1, 0) - if(reviewed = nickname, 1, 0))), 0)
        FROM points_ledger WHERE nickname IN (reviewer, reviewed))::BIGINT AS balance
FROM peers
