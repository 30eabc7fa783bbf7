SELECT driverId, count(*) AS laps, avg(milliseconds) AS avgMs FROM (SELECT DISTINCT l.* FROM lap_times l WHERE l.raceId IN (SELECT raceId FROM races WHERE year = 2012)) GROUP BY driverId
