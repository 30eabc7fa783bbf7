SELECT driverId, count(*) AS "values", avg(ms) AS avgFastestLapMs
FROM (SELECT driverId, CASE WHEN fastestLapTime = '\N' THEN 180000 WHEN regexp_full_match(fastestLapTime, '[0-9]{1,2}:[0-9]{2}\.[0-9]{3}') THEN CAST(regexp_extract(fastestLapTime, '^([0-9]{1,2}):', 1) AS BIGINT) * 60000 + CAST(regexp_extract(fastestLapTime, ':([0-9]{2})\.', 1) AS BIGINT) * 1000 + CAST(regexp_extract(fastestLapTime, '\.([0-9]{3})$', 1) AS BIGINT) END AS ms FROM results
      WHERE raceId IN (SELECT raceId FROM races WHERE year = 2012)) WHERE ms IS NOT NULL
GROUP BY driverId
