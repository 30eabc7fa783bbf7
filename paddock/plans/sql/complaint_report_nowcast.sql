WITH r AS (SELECT cmplnt_num, try_strptime(cmplnt_fr_dt, '%m/%d/%Y')::DATE AS s, try_strptime(rpt_dt, '%m/%d/%Y')::DATE AS t FROM complaints),
f AS (SELECT cmplnt_num, 12 * year(s) + month(s) AS m, min(12 * year(t) + month(t)) AS reported FROM r WHERE year(s) >= 2006 AND t >= s GROUP BY ALL),
c AS (SELECT m, reported - m AS delay, count(*) AS n FROM f GROUP BY ALL),
g AS (SELECT d, coalesce(sum(n) FILTER (delay <= d + 1) / nullif(sum(n) FILTER (delay <= d), 0), 1) AS factor
      FROM range(0, 300) AS i(d) LEFT JOIN c ON m + d + 1 <= 12 * 2022 + 12 GROUP BY d),
a AS (SELECT m, coalesce(sum(n) FILTER (m + delay <= 12 * 2022 + 12), 0) AS reported, sum(n) AS actual FROM c WHERE m <= 12 * 2022 + 12 GROUP BY m)
SELECT make_date((m - 1) // 12, (m - 1) % 12 + 1, 1), reported, reported * (SELECT product(factor) FROM g WHERE d >= 12 * 2022 + 12 - m), actual
FROM a WHERE reported > 0
