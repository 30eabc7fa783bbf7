WITH per AS (SELECT s.raceId, min(CASE WHEN s.position = 1 THEN s.driverId END) AS leaderId,
                    max(CASE WHEN s.position = 2 THEN s.points END) AS second FROM driver_standings s GROUP BY s.raceId),
l AS (SELECT per.raceId, r.year, r.round, per.leaderId,
             (SELECT max(points) FROM driver_standings s WHERE s.raceId = per.raceId AND s.driverId = per.leaderId AND s.position = 1) AS leaderPoints,
             per.second FROM per LEFT JOIN races r ON r.raceId = per.raceId)
SELECT raceId, year, round, leaderId, leaderPoints, leaderPoints - second AS gap,
       CASE WHEN year IS NULL OR row_number() OVER w = 1 THEN false ELSE leaderId IS DISTINCT FROM lag(leaderId) OVER w END AS leaderChanged
FROM l WINDOW w AS (PARTITION BY year ORDER BY round, raceId)
