WITH l AS (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times),
c AS (SELECT * FROM l WHERE NOT EXISTS (SELECT 1 FROM pit_stops p WHERE p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap = l.lap)),
a AS (SELECT raceId, driverId, count(*) AS laps, min(milliseconds) AS bestMs, CAST(median(milliseconds) AS DOUBLE) AS medianMs FROM c GROUP BY raceId, driverId)
SELECT *, CAST(rank() OVER (PARTITION BY raceId ORDER BY medianMs ASC NULLS LAST) AS INTEGER) AS paceRank FROM a
