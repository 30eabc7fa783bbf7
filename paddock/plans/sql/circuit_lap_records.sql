WITH l AS (SELECT r.circuitId, r.year, l.milliseconds AS ms, l.raceId, l.driverId, l.lap FROM lap_times l JOIN races r USING (raceId) WHERE l.milliseconds IS NOT NULL),
b AS (SELECT * FROM l QUALIFY row_number() OVER (PARTITION BY circuitId, year ORDER BY ms, raceId, lap, driverId) = 1)
SELECT b.circuitId, b.year, c.name, c.country, b.ms, b.raceId, b.driverId, b.lap,
       (SELECT min(ms) FROM b e WHERE e.circuitId = b.circuitId AND e.year <= b.year),
       NOT EXISTS (SELECT 1 FROM b e WHERE e.circuitId = b.circuitId AND e.year < b.year AND e.ms <= b.ms)
FROM b LEFT JOIN circuits c ON c.circuitId = b.circuitId
