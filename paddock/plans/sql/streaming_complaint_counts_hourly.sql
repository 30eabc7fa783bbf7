WITH x AS (SELECT DISTINCT cmplnt_num, upper(trim(boro_nm)) AS borough, try_strptime(cmplnt_fr_dt || ' ' || cmplnt_fr_tm, '%m/%d/%Y %H:%M:%S') AS ts FROM complaints WHERE try_strptime(cmplnt_fr_dt || ' ' || cmplnt_fr_tm, '%m/%d/%Y %H:%M:%S') IS NOT NULL)
SELECT borough, date_trunc('hour', ts) AS window_start, count(*) AS complaints FROM
  (SELECT DISTINCT ON (cmplnt_num, ts) * FROM x) GROUP BY borough, date_trunc('hour', ts)
