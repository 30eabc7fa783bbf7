SELECT raceId, driverId,
       CAST(coalesce(sum(CASE WHEN d < 0 THEN -d END), 0) AS BIGINT) AS positionsGained,
       CAST(coalesce(sum(CASE WHEN d > 0 THEN d END), 0) AS BIGINT) AS positionsLost
FROM (SELECT raceId, driverId, lead(position) OVER (PARTITION BY raceId, driverId ORDER BY lap) - position AS d
      FROM (SELECT DISTINCT raceId, driverId, lap, position FROM lap_times))
GROUP BY raceId, driverId
