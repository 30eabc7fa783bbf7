SELECT x.resultId, x.raceId, r.year, r.round, r.name AS raceName, x.driverId,
       d.forename || ' ' || d.surname AS fullName, CASE WHEN d.code = '\N' THEN NULL ELSE d.code END AS code,
       x.constructorId, c.name AS constructorName, x.grid, CASE WHEN regexp_full_match(x.position, '[0-9]+(\.[0-9]*)?') THEN CAST(trunc(CAST(x.position AS DOUBLE)) AS INTEGER) END AS position, x.points, s.status
FROM results x LEFT JOIN races r ON r.raceId = x.raceId LEFT JOIN drivers d ON d.driverId = x.driverId
LEFT JOIN constructors c ON c.constructorId = x.constructorId LEFT JOIN finish_status s ON s.statusId = x.statusId
