WITH per AS (SELECT r.year, x.driverId, count(*) AS starts, count(*) FILTER (WHERE CASE WHEN regexp_full_match(x.position, '[0-9]+(\.[0-9]*)?') THEN CAST(trunc(CAST(x.position AS DOUBLE)) AS INTEGER) END = 1) AS wins,
                    count(*) FILTER (WHERE CASE WHEN regexp_full_match(x.position, '[0-9]+(\.[0-9]*)?') THEN CAST(trunc(CAST(x.position AS DOUBLE)) AS INTEGER) END BETWEEN 1 AND 3) AS podiums, sum(x.points) AS points,
                    count(DISTINCT x.constructorId) AS teams
             FROM results x JOIN races r ON r.raceId = x.raceId GROUP BY r.year, x.driverId),
fin AS (SELECT f.year, s.driverId, min(s.position) AS finalPosition, arg_min(s.points, s.position) AS finalPoints
        FROM driver_standings s JOIN (SELECT r.year, r.raceId, r.round FROM races r JOIN (SELECT year, max(round) AS mr FROM races GROUP BY year) m ON r.year = m.year AND r.round = m.mr) f ON f.raceId = s.raceId GROUP BY f.year, s.driverId)
SELECT per.*, fin.finalPosition, fin.finalPoints FROM per LEFT JOIN fin ON fin.year = per.year AND fin.driverId = per.driverId
