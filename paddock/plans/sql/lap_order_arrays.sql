SELECT raceId, lap, count(*) AS cars, list(driverId ORDER BY position, driverId) AS runningOrder
FROM (SELECT DISTINCT raceId, lap, driverId, position FROM lap_times) GROUP BY raceId, lap
