SELECT raceId, driverId, lap, milliseconds,
       lag(milliseconds) OVER (PARTITION BY raceId, driverId ORDER BY lap) AS prevMs,
       milliseconds - lag(milliseconds) OVER (PARTITION BY raceId, driverId ORDER BY lap) AS deltaMs
FROM (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times)
