SELECT r.year, count(DISTINCT CASE WHEN s.position = 1 THEN s.driverId END) AS distinctLeaders
FROM driver_standings s JOIN races r ON r.raceId = s.raceId GROUP BY r.year
