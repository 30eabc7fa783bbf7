WITH d AS (SELECT DISTINCT * FROM complaints),
x AS (SELECT upper(trim(boro_nm)) AS borough, CAST(hour(try_strptime(cmplnt_fr_dt || ' ' || cmplnt_fr_tm, '%m/%d/%Y %H:%M:%S')) AS INTEGER) AS hour FROM d WHERE try_strptime(cmplnt_fr_dt || ' ' || cmplnt_fr_tm, '%m/%d/%Y %H:%M:%S') IS NOT NULL),
c AS (SELECT borough, hour, count(*) AS complaints FROM x GROUP BY borough, hour)
SELECT borough, hour, complaints, CASE WHEN (sum(complaints) OVER (PARTITION BY borough)) > 0 THEN CAST(sign(complaints) * ((2 * abs(CAST(complaints AS BIGINT)) * 10000 + CAST(sum(complaints) OVER (PARTITION BY borough) AS BIGINT)) // (2 * CAST(sum(complaints) OVER (PARTITION BY borough) AS BIGINT))) AS DOUBLE) / 10000 END AS share FROM c
