WITH per AS (SELECT r.year, l.driverId, count(DISTINCT CASE WHEN l.position = 1 THEN l.raceId || '-' || l.lap END) AS lapsLed
             FROM lap_times l JOIN races r ON r.raceId = l.raceId GROUP BY r.year, l.driverId)
SELECT year, driverId, lapsLed, CASE WHEN (sum(lapsLed) OVER (PARTITION BY year)) > 0 THEN CAST(sign(lapsLed) * ((2 * abs(CAST(lapsLed AS BIGINT)) * 100 + CAST(sum(lapsLed) OVER (PARTITION BY year) AS BIGINT)) // (2 * CAST(sum(lapsLed) OVER (PARTITION BY year) AS BIGINT))) AS DOUBLE) / 100 END AS percLapsLed FROM per
