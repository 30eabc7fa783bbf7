SELECT 'lap_times' AS table_name, 'raceId' AS column_name, count(DISTINCT raceId) + max(CASE WHEN raceId IS NULL THEN 1 ELSE 0 END) AS distinct_values, count(*) AS rows FROM lap_times
UNION ALL
SELECT 'lap_times' AS table_name, 'driverId' AS column_name, count(DISTINCT driverId) + max(CASE WHEN driverId IS NULL THEN 1 ELSE 0 END) AS distinct_values, count(*) AS rows FROM lap_times
UNION ALL
SELECT 'results' AS table_name, 'raceId' AS column_name, count(DISTINCT raceId) + max(CASE WHEN raceId IS NULL THEN 1 ELSE 0 END) AS distinct_values, count(*) AS rows FROM results
UNION ALL
SELECT 'complaints' AS table_name, 'boro_nm' AS column_name, count(DISTINCT boro_nm) + max(CASE WHEN boro_nm IS NULL THEN 1 ELSE 0 END) AS distinct_values, count(*) AS rows FROM complaints
UNION ALL
SELECT 'complaints' AS table_name, 'addr_pct_cd' AS column_name, count(DISTINCT addr_pct_cd) + max(CASE WHEN addr_pct_cd IS NULL THEN 1 ELSE 0 END) AS distinct_values, count(*) AS rows FROM complaints
UNION ALL
SELECT 'complaints' AS table_name, 'ky_cd' AS column_name, count(DISTINCT ky_cd) + max(CASE WHEN ky_cd IS NULL THEN 1 ELSE 0 END) AS distinct_values, count(*) AS rows FROM complaints
