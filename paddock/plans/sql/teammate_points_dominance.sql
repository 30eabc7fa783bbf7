WITH ts AS (SELECT DISTINCT r.year, x.driverId, x.constructorId FROM results x JOIN races r ON r.raceId = x.raceId),
sp AS (SELECT f.year, s.driverId, max(s.points) AS sp FROM driver_standings s JOIN (SELECT r.year, r.raceId, r.round FROM races r JOIN (SELECT year, max(round) AS mr FROM races GROUP BY year) m ON r.year = m.year AND r.round = m.mr) f ON f.raceId = s.raceId GROUP BY f.year, s.driverId),
t AS (SELECT ts.year, ts.driverId, ts.constructorId, sp.sp,
             max(sp.sp) OVER (PARTITION BY ts.year, ts.constructorId) AS tm FROM ts JOIN sp ON sp.year = ts.year AND sp.driverId = ts.driverId),
per AS (SELECT driverId, count(*) AS teamSeasons, count(*) FILTER (WHERE sp = tm AND tm > 0) AS dominantSeasons FROM t GROUP BY driverId)
SELECT driverId, teamSeasons, dominantSeasons, CASE WHEN (teamSeasons) > 0 THEN CAST(sign(dominantSeasons) * ((2 * abs(CAST(dominantSeasons AS BIGINT)) * 10000 + CAST(teamSeasons AS BIGINT)) // (2 * CAST(teamSeasons AS BIGINT))) AS DOUBLE) / 100 END AS dominationPerc FROM per WHERE teamSeasons >= 1
