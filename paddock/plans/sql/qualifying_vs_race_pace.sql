WITH t AS (SELECT raceId, driverId, unnest([q1, q2, q3]) AS q FROM qualifying),
q AS (SELECT raceId, driverId, min(split_part(q, ':', 1)::INT * 60000 + round(split_part(q, ':', 2)::DOUBLE * 1000)) AS q
      FROM t WHERE regexp_full_match(q, '[0-9]{1,2}:[0-9]{2}\.[0-9]{3}') AND q NOT IN ('0:00.000', '00:00.000') GROUP BY ALL),
r AS (SELECT raceId, driverId, avg(ms) AS r FROM (SELECT DISTINCT raceId, driverId, lap, milliseconds AS ms FROM lap_times) GROUP BY ALL)
SELECT year, driverId, count(*), avg(q), avg(r), avg(r) - avg(q), avg(100 * (r - q) / q)
FROM q JOIN r USING (raceId, driverId) JOIN races USING (raceId) GROUP BY year, driverId
