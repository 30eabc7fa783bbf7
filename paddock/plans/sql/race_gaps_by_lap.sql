WITH l AS (SELECT DISTINCT raceId, driverId, lap, milliseconds AS ms FROM lap_times WHERE lap >= 1),
e AS (SELECT a.raceId, a.driverId, a.lap, CASE WHEN count(b.ms) = a.lap THEN sum(b.ms) END AS elapsed
      FROM l a JOIN l b ON a.raceId = b.raceId AND a.driverId = b.driverId AND b.lap <= a.lap GROUP BY a.raceId, a.driverId, a.lap)
SELECT raceId, driverId, lap, elapsed, elapsed - min(elapsed) OVER (PARTITION BY raceId, lap),
       elapsed - lag(elapsed) OVER (PARTITION BY raceId, lap ORDER BY elapsed NULLS LAST, driverId) FROM e
