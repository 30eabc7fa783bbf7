WITH x AS (SELECT r.year, x.raceId, x.constructorId, x.points, CASE WHEN regexp_full_match(x.position, '[0-9]+(\.[0-9]*)?') THEN CAST(trunc(CAST(x.position AS DOUBLE)) AS INTEGER) END AS p FROM results x JOIN races r ON r.raceId = x.raceId),
per AS (SELECT year, constructorId, count(*) AS entries, count(*) FILTER (WHERE p = 1) AS wins, sum(points) AS points FROM x GROUP BY year, constructorId),
ot AS (SELECT year, constructorId, count(*) AS oneTwos FROM (SELECT year, raceId, constructorId FROM x GROUP BY year, raceId, constructorId
       HAVING bool_or(p = 1) AND bool_or(p = 2)) GROUP BY year, constructorId),
fin AS (SELECT f.year, s.constructorId, min(s.position) AS finalPosition FROM constructor_standings s JOIN (SELECT r.year, r.raceId, r.round FROM races r JOIN (SELECT year, max(round) AS mr FROM races GROUP BY year) m ON r.year = m.year AND r.round = m.mr) f ON f.raceId = s.raceId GROUP BY f.year, s.constructorId)
SELECT per.year, per.constructorId, per.entries, per.wins, coalesce(ot.oneTwos, 0) AS oneTwos, per.points, fin.finalPosition
FROM per LEFT JOIN ot ON ot.year = per.year AND ot.constructorId = per.constructorId
LEFT JOIN fin ON fin.year = per.year AND fin.constructorId = per.constructorId
