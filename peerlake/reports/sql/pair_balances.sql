SELECT least(reviewer, reviewed) AS peer1, greatest(reviewer, reviewed) AS peer2,
       coalesce(sum(points) FILTER (reviewer < reviewed), 0)::BIGINT AS earned1,
       coalesce(sum(points) FILTER (reviewer > reviewed), 0)::BIGINT AS earned2,
       earned1 - earned2 AS net_points
FROM points_ledger
WHERE reviewer <> reviewed
GROUP BY 1, 2
