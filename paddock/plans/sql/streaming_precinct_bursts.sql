WITH x AS (SELECT DISTINCT cmplnt_num, addr_pct_cd, try_strptime(cmplnt_fr_dt || ' ' || cmplnt_fr_tm, '%m/%d/%Y %H:%M:%S') AS ts FROM complaints WHERE try_strptime(cmplnt_fr_dt || ' ' || cmplnt_fr_tm, '%m/%d/%Y %H:%M:%S') IS NOT NULL AND addr_pct_cd IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
      FROM x WINDOW w AS (PARTITION BY addr_pct_cd ORDER BY ts)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY addr_pct_cd ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT addr_pct_cd, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS complaints
FROM s GROUP BY addr_pct_cd, sid HAVING count(*) >= 3
