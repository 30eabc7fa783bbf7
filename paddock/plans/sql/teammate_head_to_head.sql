WITH el AS (SELECT x.raceId, x.driverId, x.constructorId, r.year,
                   coalesce(CASE WHEN regexp_full_match(x.position, '[0-9]+(\.[0-9]*)?') THEN CAST(trunc(CAST(x.position AS DOUBLE)) AS INTEGER) END, 100) AS fin,
                   CASE WHEN x.grid IS NULL OR x.grid = 0 THEN 100 ELSE x.grid END AS g
            FROM results x JOIN races r ON r.raceId = x.raceId
            WHERE x.driverId IN (SELECT driverId FROM results GROUP BY driverId HAVING count(*) FILTER (WHERE statusId = 1) >= 5)),
f AS (SELECT *, fin = min(fin) OVER (PARTITION BY raceId, constructorId) AS bf,
             g = min(g) OVER (PARTITION BY raceId, constructorId) AS bg FROM el),
s AS (SELECT year, driverId, 100.0 * count(*) FILTER (WHERE bf) / count(*) AS posPerc,
             100.0 * count(*) FILTER (WHERE bg) / count(*) AS gridPerc FROM f GROUP BY year, driverId),
m AS (SELECT DISTINCT year, constructorId, driverId FROM f),
tm AS (SELECT m.year, m.constructorId, max(s.posPerc) AS mp, max(s.gridPerc) AS mg FROM m JOIN s ON s.year = m.year AND s.driverId = m.driverId GROUP BY m.year, m.constructorId),
um AS (SELECT m.year, m.driverId, max(tm.mp) AS mp, max(tm.mg) AS mg FROM m JOIN tm ON tm.year = m.year AND tm.constructorId = m.constructorId GROUP BY m.year, m.driverId)
SELECT s.driverId, count(*) AS seasons, avg(s.posPerc) AS avgTopPosPerc, avg(s.gridPerc) AS avgTopGridPerc,
       avg(CASE WHEN s.posPerc = um.mp THEN 1.0 ELSE 0.0 END) AS avgPosDom,
       avg(CASE WHEN s.gridPerc = um.mg THEN 1.0 ELSE 0.0 END) AS avgGridDom
FROM s JOIN um ON um.year = s.year AND um.driverId = s.driverId GROUP BY s.driverId
