WITH d AS (SELECT DISTINCT * FROM complaints),
x AS (SELECT upper(trim(boro_nm)) AS borough, law_cat_cd,
             date_diff('day', CAST(try_strptime(cmplnt_fr_dt, '%m/%d/%Y') AS DATE), CAST(try_strptime(rpt_dt, '%m/%d/%Y') AS DATE)) AS delay
      FROM d WHERE try_strptime(cmplnt_fr_dt, '%m/%d/%Y') IS NOT NULL AND try_strptime(rpt_dt, '%m/%d/%Y') IS NOT NULL)
SELECT borough, law_cat_cd, count(*) AS complaints, avg(delay) AS meanDelay, max(delay) AS maxDelay,
       count(*) FILTER (WHERE delay > 30) / count(*) AS lateShare FROM x GROUP BY borough, law_cat_cd
