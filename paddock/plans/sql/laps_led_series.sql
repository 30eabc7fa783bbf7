WITH per AS (SELECT l.driverId, count(DISTINCT CASE WHEN l.position = 1 THEN l.raceId || '-' || l.lap END) AS value
             FROM lap_times l WHERE l.raceId IN (SELECT raceId FROM races WHERE year = 2021) GROUP BY l.driverId)
SELECT p.driverId, d.code AS label, p.value FROM per p LEFT JOIN drivers d ON d.driverId = p.driverId
ORDER BY p.value, label, p.driverId
