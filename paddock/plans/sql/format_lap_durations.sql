SELECT raceId, driverId, lap, milliseconds, CASE WHEN milliseconds IS NOT NULL THEN CAST(milliseconds // 60000 AS VARCHAR) || ':' || lpad(CAST((milliseconds // 1000) % 60 AS VARCHAR), 2, '0') || '.' || lpad(CAST(milliseconds % 1000 AS VARCHAR), 3, '0') END AS formatted,
       CASE WHEN milliseconds IS NOT NULL THEN coalesce(CASE WHEN milliseconds IS NOT NULL THEN CAST(milliseconds // 60000 AS VARCHAR) || ':' || lpad(CAST((milliseconds // 1000) % 60 AS VARCHAR), 2, '0') || '.' || lpad(CAST(milliseconds % 1000 AS VARCHAR), 3, '0') END = time, false) END AS matches
FROM (SELECT DISTINCT raceId, driverId, lap, milliseconds, time FROM lap_times)
