WITH l AS (SELECT DISTINCT raceId, driverId, lap, position AS p FROM lap_times),
s AS (SELECT a.raceId, a.driverId, a.lap, a.p, b.p AS q,
             EXISTS (SELECT 1 FROM pit_stops t WHERE t.raceId = a.raceId AND t.driverId = a.driverId AND t.lap IN (a.lap, a.lap + 1)) AS pit
      FROM l a JOIN l b ON b.raceId = a.raceId AND b.driverId = a.driverId AND b.lap = a.lap + 1),
c AS (SELECT r.year, a.driverId, b.driverId AS passedId, count(*) AS n, count(*) FILTER (NOT a.pit AND NOT b.pit) AS t
      FROM s a JOIN s b ON b.raceId = a.raceId AND b.lap = a.lap AND a.p > b.p AND a.q < b.q JOIN races r ON r.raceId = a.raceId
      GROUP BY ALL)
SELECT c.year, c.driverId, c.passedId, c.n, coalesce(d.n, 0), CASE WHEN c.year >= 2011 THEN c.t END
FROM c LEFT JOIN c d ON d.year = c.year AND d.driverId = c.passedId AND d.passedId = c.driverId
