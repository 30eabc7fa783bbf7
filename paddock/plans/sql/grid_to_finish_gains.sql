WITH g AS (SELECT raceId, driverId, grid - CASE WHEN regexp_full_match(position, '[0-9]+(\.[0-9]*)?') THEN CAST(trunc(CAST(position AS DOUBLE)) AS INTEGER) END AS gain FROM results WHERE CASE WHEN regexp_full_match(position, '[0-9]+(\.[0-9]*)?') THEN CAST(trunc(CAST(position AS DOUBLE)) AS INTEGER) END IS NOT NULL AND grid > 0)
SELECT raceId, count(*) AS classified, avg(gain) AS meanGain, max(gain) AS bestGain,
       min(driverId) FILTER (WHERE gain = (SELECT max(gain) FROM g g2 WHERE g2.raceId = g.raceId)) AS climberId
FROM g GROUP BY raceId
