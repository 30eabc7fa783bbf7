WITH x AS (SELECT r.year AS y, s.constructorId AS c, s.laps, coalesce(f.status NOT IN ('Finished', 'Disqualified', 'Accident', 'Collision', 'Spun off', 'Withdrew')
                  AND NOT regexp_full_match(f.status, '\+[0-9]+ Laps?'), false) AS broke
           FROM results s JOIN races r USING (raceId) LEFT JOIN finish_status f USING (statusId)),
e AS (SELECT DISTINCT y, laps AS lap FROM x WHERE broke),
k AS (SELECT e.y, x.c, e.lap, count(*) AS n1, count(*) FILTER (broke AND x.laps = e.lap) AS d1 FROM e JOIN x ON x.y = e.y AND x.laps >= e.lap GROUP BY ALL),
t AS (SELECT *, sum(n1) OVER (PARTITION BY y, lap) AS n, sum(d1) OVER (PARTITION BY y, lap) AS d FROM k),
v AS (SELECT y, c, sum(d1 - d * n1 / n) AS excess, sum(CASE WHEN n > 1 THEN d * (n1 / n) * (1 - n1 / n) * (n - d) / (n - 1) ELSE 0 END) AS variance FROM t GROUP BY y, c)
SELECT t.y, t.c, t.lap, n1, d1, product(1 - d1 / n1) OVER (PARTITION BY t.y, t.c ORDER BY t.lap), CASE WHEN variance > 1e-12 THEN excess * excess / variance END
FROM t JOIN v ON v.y = t.y AND v.c = t.c
