SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM lap_times)) AS distinctRows,
       count(DISTINCT driverId) AS distinctDrivers, count(DISTINCT raceId) AS distinctRaces,
       count(milliseconds) AS timedLaps FROM lap_times
