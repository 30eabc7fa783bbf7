WITH l AS (SELECT DISTINCT raceId, driverId, lap, milliseconds AS ms FROM lap_times),
x AS (SELECT l.*, min(ms) OVER (PARTITION BY raceId, driverId) AS best,
             1 + (SELECT count(*) FROM pit_stops p WHERE p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap < l.lap) AS stint,
             EXISTS (SELECT 1 FROM pit_stops p WHERE p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap IN (l.lap, l.lap - 1)) AS pit FROM l),
g AS (SELECT raceId, driverId, stint, count(*) AS n, regr_slope(ms, lap) AS slope FROM x
      WHERE lap > 1 AND NOT pit AND ms <= 1.07 * best GROUP BY ALL),
t AS (SELECT y.raceId, y.driverId, y.stint, nullif(upper(trim(compound)), '\N') AS compound, coalesce(n, 0) AS laps, CASE WHEN n >= 5 THEN slope + 60 END AS ms
      FROM tyres y LEFT JOIN g USING (raceId, driverId, stint))
SELECT *, CASE WHEN compound IS NOT NULL THEN avg(ms) OVER (PARTITION BY raceId, compound) END FROM t
