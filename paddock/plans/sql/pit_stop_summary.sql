SELECT raceId, driverId, count(DISTINCT stop) AS stops, CAST(sum(milliseconds) AS BIGINT) AS totalMs,
       min(milliseconds) AS shortestMs, min(lap) AS firstLap
FROM (SELECT DISTINCT raceId, driverId, stop, lap, milliseconds FROM pit_stops) GROUP BY raceId, driverId
