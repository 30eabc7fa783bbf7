WITH lead AS (SELECT raceId, lap, min(driverId) AS leader FROM lap_times WHERE position = 1 GROUP BY raceId, lap),
s AS (SELECT *, lag(leader) OVER (PARTITION BY raceId ORDER BY lap) AS prev FROM lead)
SELECT raceId, count(DISTINCT leader) AS leaders, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> leader) AS leadChanges,
       arg_min(leader, lap) AS firstLeaderId FROM s GROUP BY raceId
