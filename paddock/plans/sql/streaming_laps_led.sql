SELECT raceId, driverId, count(DISTINCT lap) AS lapsLed FROM lap_times WHERE position = 1 GROUP BY raceId, driverId
