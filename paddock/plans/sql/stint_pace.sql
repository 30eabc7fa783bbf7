WITH l AS (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times),
s AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
x AS (
    SELECT l.*, (SELECT count(*) FROM s WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap < l.lap) AS stint
    FROM l
    WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap = l.lap)
)
SELECT raceId, driverId, CAST(stint AS INTEGER) AS stint, count(*) AS laps, avg(milliseconds) AS meanMs,
       stddev_samp(milliseconds) AS stddevMs, min(milliseconds) AS bestMs
FROM x GROUP BY raceId, driverId, stint
