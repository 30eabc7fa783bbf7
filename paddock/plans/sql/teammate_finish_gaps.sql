WITH x AS (SELECT raceId, constructorId, driverId, CASE WHEN regexp_full_match(position, '[0-9]+(\.[0-9]*)?') THEN CAST(trunc(CAST(position AS DOUBLE)) AS INTEGER) END AS p FROM results WHERE CASE WHEN regexp_full_match(position, '[0-9]+(\.[0-9]*)?') THEN CAST(trunc(CAST(position AS DOUBLE)) AS INTEGER) END IS NOT NULL),
g AS (SELECT raceId, constructorId, arg_min(driverId, p * 1000000000000 + driverId) AS leadDriverId,
             list_sort(list(p)) AS ps FROM x GROUP BY raceId, constructorId HAVING count(*) >= 2)
SELECT raceId, constructorId, leadDriverId, ps[1] AS bestPosition, ps[2] AS secondPosition, ps[2] - ps[1] AS gap FROM g
