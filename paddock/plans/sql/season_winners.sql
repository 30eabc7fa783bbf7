SELECT r.year, count(DISTINCT CASE WHEN CASE WHEN regexp_full_match(x.position, '[0-9]+(\.[0-9]*)?') THEN CAST(trunc(CAST(x.position AS DOUBLE)) AS INTEGER) END = 1 THEN x.driverId END) AS distinctWinners
FROM results x JOIN races r ON r.raceId = x.raceId GROUP BY r.year
