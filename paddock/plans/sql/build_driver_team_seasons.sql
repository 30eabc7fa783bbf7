SELECT DISTINCT r.year, x.driverId, x.constructorId FROM results x LEFT JOIN races r ON r.raceId = x.raceId
