WITH o AS (SELECT raceId, year, circuitId, row_number() OVER (ORDER BY date, raceId) AS i FROM races),
d AS (SELECT driverId, i, year, circuitId, min(positionOrder) AS place, sum(points) AS pts FROM results JOIN o USING (raceId) GROUP BY ALL),
c AS (SELECT constructorId, i, sum(points) AS pts FROM results JOIN o USING (raceId) GROUP BY ALL)
SELECT s.resultId, s.raceId, s.driverId, s.constructorId, (SELECT count(*) FROM d WHERE d.driverId = s.driverId AND d.i < o.i),
       (SELECT avg(place) FROM (SELECT place FROM d WHERE d.driverId = s.driverId AND d.i < o.i ORDER BY d.i DESC LIMIT 5)),
       (SELECT coalesce(sum(pts), 0) FROM d WHERE d.driverId = s.driverId AND d.i < o.i AND d.year = o.year),
       (SELECT min(place) FROM d WHERE d.driverId = s.driverId AND d.i < o.i AND d.circuitId = o.circuitId),
       (SELECT avg(pts) FROM (SELECT pts FROM c WHERE c.constructorId = s.constructorId AND c.i < o.i ORDER BY c.i DESC LIMIT 5))
FROM results s JOIN o USING (raceId)
