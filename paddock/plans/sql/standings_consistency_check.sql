WITH s AS (SELECT s.*, r.year, r.round FROM driver_standings s JOIN races r ON r.raceId = s.raceId),
x AS (SELECT x.driverId, r.year, r.round, x.points, CASE WHEN regexp_full_match(x.position, '[0-9]+(\.[0-9]*)?') THEN CAST(trunc(CAST(x.position AS DOUBLE)) AS INTEGER) END AS p FROM results x JOIN races r ON r.raceId = x.raceId),
e AS (SELECT s.driverStandingsId, s.raceId, s.driverId, s.points, s.wins,
             coalesce((SELECT sum(points) FROM x WHERE x.driverId = s.driverId AND x.year = s.year AND x.round <= s.round), 0) AS expectedPoints,
             coalesce((SELECT count(*) FILTER (WHERE p = 1) FROM x WHERE x.driverId = s.driverId AND x.year = s.year AND x.round <= s.round), 0) AS expectedWins
      FROM s)
SELECT driverStandingsId, raceId, driverId, points, expectedPoints, wins, expectedWins FROM e
WHERE abs(points - expectedPoints) > 1e-9 OR wins <> expectedWins
