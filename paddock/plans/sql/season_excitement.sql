WITH o AS (SELECT r.year, CAST(sum(c.positionsGained) AS BIGINT) AS positionsGainedSeason
           FROM (SELECT raceId, driverId,
       CAST(coalesce(sum(CASE WHEN d < 0 THEN -d END), 0) AS BIGINT) AS positionsGained,
       CAST(coalesce(sum(CASE WHEN d > 0 THEN d END), 0) AS BIGINT) AS positionsLost
FROM (SELECT raceId, driverId, lead(position) OVER (PARTITION BY raceId, driverId ORDER BY lap) - position AS d
      FROM (SELECT DISTINCT raceId, driverId, lap, position FROM lap_times))
GROUP BY raceId, driverId) c JOIN races r ON r.raceId = c.raceId GROUP BY r.year),
l AS (SELECT r.year, count(DISTINCT CASE WHEN s.position = 1 THEN s.driverId END) AS distinctLeaders
      FROM driver_standings s JOIN races r ON r.raceId = s.raceId GROUP BY r.year),
w AS (SELECT r.year, count(DISTINCT CASE WHEN CASE WHEN regexp_full_match(x.position, '[0-9]+(\.[0-9]*)?') THEN CAST(trunc(CAST(x.position AS DOUBLE)) AS INTEGER) END = 1 THEN x.driverId END) AS distinctWinners
      FROM results x JOIN races r ON r.raceId = x.raceId GROUP BY r.year),
ro AS (SELECT *, CAST(rank() OVER (ORDER BY positionsGainedSeason DESC NULLS LAST) AS INTEGER) AS rankPositionsGained FROM o),
rl AS (SELECT *, CAST(rank() OVER (ORDER BY distinctLeaders DESC NULLS LAST) AS INTEGER) AS rankDistinctLeaders FROM l),
rw AS (SELECT *, CAST(rank() OVER (ORDER BY distinctWinners DESC NULLS LAST) AS INTEGER) AS rankDistinctWinners FROM w),
j AS (SELECT ro.year, positionsGainedSeason, rankPositionsGained, distinctLeaders, rankDistinctLeaders,
             distinctWinners, rankDistinctWinners,
             CAST(floor((rankPositionsGained + rankDistinctLeaders + rankDistinctWinners) / 3.0) AS BIGINT) AS avgRank
      FROM ro JOIN rl ON rl.year = ro.year JOIN rw ON rw.year = ro.year)
SELECT *, CAST(rank() OVER (ORDER BY avgRank ASC NULLS FIRST) AS INTEGER) AS overallRank FROM j
