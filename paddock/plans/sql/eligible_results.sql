SELECT resultId, raceId, driverId, constructorId, grid, position, points, statusId FROM results
WHERE driverId IN (SELECT driverId FROM results GROUP BY driverId HAVING count(*) FILTER (WHERE statusId = 1) >= 5)
