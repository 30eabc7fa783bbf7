SELECT DISTINCT raceId, driverId, stop, lap, milliseconds FROM pit_stops WHERE milliseconds > 60000
