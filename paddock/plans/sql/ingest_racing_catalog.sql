SELECT 'races' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM races
UNION ALL
SELECT 'results' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM results
UNION ALL
SELECT 'lap_times' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM lap_times
UNION ALL
SELECT 'pit_stops' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM pit_stops
UNION ALL
SELECT 'drivers' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM drivers
UNION ALL
SELECT 'constructors' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM constructors
UNION ALL
SELECT 'driver_standings' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM driver_standings
UNION ALL
SELECT 'constructor_standings' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM constructor_standings
UNION ALL
SELECT 'finish_status' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM finish_status
