SELECT 'races' AS table_name, CAST(NULL AS VARCHAR) AS partition_column, count(*) AS rows_written, 1 AS partitions FROM races
UNION ALL
SELECT 'results' AS table_name, CAST(NULL AS VARCHAR) AS partition_column, count(*) AS rows_written, 1 AS partitions FROM results
UNION ALL
SELECT 'lap_times' AS table_name, 'driverId' AS partition_column, count(*) AS rows_written, count(DISTINCT driverId) + max(CASE WHEN driverId IS NULL THEN 1 ELSE 0 END) AS partitions FROM lap_times
UNION ALL
SELECT 'pit_stops' AS table_name, CAST(NULL AS VARCHAR) AS partition_column, count(*) AS rows_written, 1 AS partitions FROM pit_stops
UNION ALL
SELECT 'drivers' AS table_name, CAST(NULL AS VARCHAR) AS partition_column, count(*) AS rows_written, 1 AS partitions FROM drivers
UNION ALL
SELECT 'constructors' AS table_name, CAST(NULL AS VARCHAR) AS partition_column, count(*) AS rows_written, 1 AS partitions FROM constructors
UNION ALL
SELECT 'driver_standings' AS table_name, CAST(NULL AS VARCHAR) AS partition_column, count(*) AS rows_written, 1 AS partitions FROM driver_standings
UNION ALL
SELECT 'constructor_standings' AS table_name, CAST(NULL AS VARCHAR) AS partition_column, count(*) AS rows_written, 1 AS partitions FROM constructor_standings
UNION ALL
SELECT 'finish_status' AS table_name, CAST(NULL AS VARCHAR) AS partition_column, count(*) AS rows_written, 1 AS partitions FROM finish_status
