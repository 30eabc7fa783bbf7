WITH per AS (SELECT driverId, count(*) AS laps FROM (SELECT DISTINCT l.* FROM lap_times l WHERE l.raceId IN (SELECT raceId FROM races WHERE year = 2012)) GROUP BY driverId),
tot AS (SELECT count(*) AS n, sum(laps) AS total FROM per)
SELECT driverId, laps, CAST(total AS BIGINT) AS seasonLaps, n AS drivers FROM per, tot WHERE laps * n >= total
