WITH starts AS (
    SELECT DISTINCT peer, regexp_extract(task, '(?s)^(C|CPP|A|DO|SQL)._', 1) AS block
    FROM checks
    WHERE peer IS NOT NULL
),
counts AS (
    SELECT count(*) FILTER (block = 'A') AS n1, count(*) FILTER (block = 'DO') AS n2,
           count(DISTINCT peer) FILTER (block IN ('A', 'DO')) AS either,
           (SELECT nullif(count(*), 0) FROM peers) AS everyone
    FROM starts
)
SELECT round(100 * n1 / everyone)::BIGINT AS block1_pct,
       round(100 * n2 / everyone)::BIGINT AS block2_pct,
       round(100 * either / everyone)::BIGINT AS either_pct,
       round(100 * (n1 + n2 - either) / everyone)::BIGINT AS both_pct,
       round(100 * (everyone - either) / everyone)::BIGINT AS neither_pct
FROM counts
WHERE n1 > 0 AND n2 > 0
