WITH per AS (SELECT r.year, x.constructorId, sum(x.points) AS points FROM results x JOIN races r ON r.raceId = x.raceId GROUP BY r.year, x.constructorId)
SELECT year, constructorId, points,
       CASE WHEN sum(points) OVER (PARTITION BY year) <> 0 THEN round(points / sum(points) OVER (PARTITION BY year), 4) END AS share
FROM per
