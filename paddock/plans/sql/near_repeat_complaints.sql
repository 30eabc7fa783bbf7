WITH r AS (SELECT DISTINCT cmplnt_num AS c, try_strptime(cmplnt_fr_dt || ' ' || cmplnt_fr_tm, '%m/%d/%Y %H:%M:%S') AS s, ky_cd AS k,
                  try_cast(latitude AS DOUBLE) AS la, try_cast(longitude AS DOUBLE) AS lo FROM complaints),
x AS (SELECT * FROM r WHERE s IS NOT NULL AND la BETWEEN -90 AND 90 AND lo BETWEEN -180 AND 180),
p AS (SELECT a.c, a.s, a.k, b.c AS prior, b.s AS seen FROM x a JOIN x b ON a.k = b.k AND b.s < a.s AND b.s >= a.s - INTERVAL 28 DAY AND a.c <> b.c
      WHERE 2 * 6371000 * asin(sqrt(least(1, sin(radians(a.la - b.la) / 2) ** 2 + cos(radians(a.la)) * cos(radians(b.la)) * sin(radians(a.lo - b.lo) / 2) ** 2))) <= 500),
g AS (SELECT c, s, k, count(DISTINCT prior) AS n, max(seen) AS last FROM p GROUP BY c, s, k)
SELECT d.c, d.s, d.k, coalesce(n, 0), last FROM (SELECT DISTINCT c, s, k FROM x) d
LEFT JOIN g ON g.c IS NOT DISTINCT FROM d.c AND g.s = d.s AND g.k IS NOT DISTINCT FROM d.k
