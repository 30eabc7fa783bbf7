WITH x AS (
    SELECT DISTINCT addr_pct_cd, prem_typ_desc, cmplnt_num,
           try_strptime(cmplnt_fr_dt || ' ' || cmplnt_fr_tm, '%m/%d/%Y %H:%M:%S') AS ts
    FROM complaints
    WHERE addr_pct_cd IS NOT NULL AND try_strptime(cmplnt_fr_dt || ' ' || cmplnt_fr_tm, '%m/%d/%Y %H:%M:%S') IS NOT NULL
),
s AS (
    SELECT *, lag(ts) OVER (PARTITION BY addr_pct_cd, prem_typ_desc ORDER BY ts, cmplnt_num) AS prev FROM x
),
p AS (
    SELECT addr_pct_cd, prem_typ_desc, count(*) AS complaints,
           count(*) FILTER (WHERE prev IS NOT NULL AND ts - prev <= INTERVAL 7 DAY) AS repeats
    FROM s GROUP BY addr_pct_cd, prem_typ_desc
)
SELECT addr_pct_cd, prem_typ_desc, complaints, repeats,
       CAST(sign(repeats) * ((2 * repeats * 10000 + complaints) // (2 * complaints)) AS DOUBLE) / 10000 AS repeatShare
FROM p
