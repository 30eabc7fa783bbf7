WITH x AS (SELECT year(try_strptime(cmplnt_fr_dt, '%m/%d/%Y')) AS y, upper(trim(boro_nm)) AS b, law_cat_cd AS l, cmplnt_num FROM complaints),
g AS (SELECT y, b, l, grouping(b) = 1 AS ab, grouping(l) = 1 AS al, count(DISTINCT cmplnt_num) AS n
      FROM x WHERE y IS NOT NULL GROUP BY GROUPING SETS ((y, b, l), (y, b), (y, l), (y)))
SELECT g.y, g.b, g.l, g.ab, g.al, g.n, coalesce(p.n, 0), 100.0 * (g.n - p.n) / nullif(p.n, 0)
FROM g LEFT JOIN g p ON p.y = g.y - 1 AND p.b IS NOT DISTINCT FROM g.b AND p.l IS NOT DISTINCT FROM g.l AND p.ab = g.ab AND p.al = g.al
