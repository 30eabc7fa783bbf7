SELECT r.year, x.driverId, sum(x.points) AS points, count(*) FILTER (WHERE CASE WHEN regexp_full_match(x.position, '[0-9]+(\.[0-9]*)?') THEN CAST(trunc(CAST(x.position AS DOUBLE)) AS INTEGER) END = 1) AS wins, count(*) AS races
FROM results x JOIN races r ON r.raceId = x.raceId GROUP BY r.year, x.driverId
