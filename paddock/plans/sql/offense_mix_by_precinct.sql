WITH d AS (SELECT DISTINCT * FROM complaints),
c AS (SELECT addr_pct_cd, ky_cd, count(*) AS complaints FROM d GROUP BY addr_pct_cd, ky_cd)
SELECT addr_pct_cd, ky_cd, complaints, CASE WHEN (sum(complaints) OVER (PARTITION BY addr_pct_cd)) > 0 THEN CAST(sign(complaints) * ((2 * abs(CAST(complaints AS BIGINT)) * 10000 + CAST(sum(complaints) OVER (PARTITION BY addr_pct_cd) AS BIGINT)) // (2 * CAST(sum(complaints) OVER (PARTITION BY addr_pct_cd) AS BIGINT))) AS DOUBLE) / 10000 END AS share,
       complaints = max(complaints) OVER (PARTITION BY addr_pct_cd) AS isTop FROM c
