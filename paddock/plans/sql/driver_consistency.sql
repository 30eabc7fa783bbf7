WITH laps AS (SELECT driverId, count(*) AS laps, avg(milliseconds) AS avgMs FROM (SELECT DISTINCT l.* FROM lap_times l WHERE l.raceId IN (SELECT raceId FROM races WHERE year = 2012)) GROUP BY driverId),
tot AS (SELECT count(*) AS n, sum(laps) AS total FROM laps),
fast AS (SELECT driverId, avg(ms) AS avgFast FROM (SELECT driverId, CASE WHEN fastestLapTime = '\N' THEN 180000 WHEN regexp_full_match(fastestLapTime, '[0-9]{1,2}:[0-9]{2}\.[0-9]{3}') THEN CAST(regexp_extract(fastestLapTime, '^([0-9]{1,2}):', 1) AS BIGINT) * 60000 + CAST(regexp_extract(fastestLapTime, ':([0-9]{2})\.', 1) AS BIGINT) * 1000 + CAST(regexp_extract(fastestLapTime, '\.([0-9]{3})$', 1) AS BIGINT) END AS ms FROM results
         WHERE raceId IN (SELECT raceId FROM races WHERE year = 2012)) WHERE ms IS NOT NULL GROUP BY driverId),
gap AS (SELECT l.driverId, CAST(floor(abs(l.avgMs - f.avgFast)) AS BIGINT) AS avgDiffMs
        FROM laps l, tot JOIN fast f ON f.driverId = l.driverId WHERE l.laps * tot.n >= tot.total)
SELECT g.driverId, d.forename || ' ' || d.surname AS driver, g.avgDiffMs, CASE WHEN g.avgDiffMs IS NOT NULL THEN CAST(g.avgDiffMs // 60000 AS VARCHAR) || ':' || lpad(CAST((g.avgDiffMs // 1000) % 60 AS VARCHAR), 2, '0') || '.' || lpad(CAST(g.avgDiffMs % 1000 AS VARCHAR), 3, '0') END AS avgDiff
FROM gap g LEFT JOIN drivers d ON d.driverId = g.driverId
ORDER BY g.avgDiffMs, g.driverId
