WITH r AS (SELECT cmplnt_num, addr_pct_cd AS p, try_strptime(cmplnt_fr_dt || ' ' || cmplnt_fr_tm, '%m/%d/%Y %H:%M:%S') AS s,
                  try_strptime(cmplnt_to_dt || ' ' || cmplnt_to_tm, '%m/%d/%Y %H:%M:%S') AS e FROM complaints),
i AS (SELECT DISTINCT cmplnt_num, p, s, CASE WHEN e >= s THEN e ELSE s + INTERVAL 2 HOUR END AS e FROM r WHERE year(s) BETWEEN 2006 AND 2023),
n AS (SELECT a.p, a.s, a.k, count(*) AS n FROM (SELECT p, s, count(*) AS k FROM i GROUP BY ALL) a
      JOIN i b ON a.p IS NOT DISTINCT FROM b.p AND b.s <= a.s AND b.e >= a.s GROUP BY ALL)
SELECT p, s::DATE, sum(k), max(n), min_by(s, (-n, s)) FROM n GROUP BY p, s::DATE
