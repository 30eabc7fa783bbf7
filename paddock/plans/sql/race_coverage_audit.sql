WITH ids AS (SELECT raceId FROM races UNION SELECT raceId FROM results UNION SELECT raceId FROM lap_times)
SELECT i.raceId, (SELECT max(year) FROM races r WHERE r.raceId = i.raceId) AS year,
       EXISTS (SELECT 1 FROM races r WHERE r.raceId = i.raceId) AS inRaces,
       (SELECT count(*) FROM results x WHERE x.raceId = i.raceId) AS resultRows,
       (SELECT count(*) FROM lap_times l WHERE l.raceId = i.raceId) AS lapRows
FROM ids i
