WITH x AS (SELECT r.year, s.constructorId, s.laps,
                  CASE WHEN f.status NOT IN ('Finished', 'Disqualified', 'Accident', 'Collision', 'Spun off', 'Withdrew')
                        AND NOT regexp_full_match(f.status, '\+[0-9]+ Laps?') THEN f.status END AS cause
           FROM results s JOIN races r USING (raceId) LEFT JOIN finish_status f USING (statusId)),
m AS (SELECT year, constructorId, cause FROM x WHERE cause IS NOT NULL GROUP BY year, constructorId, cause
      QUALIFY row_number() OVER (PARTITION BY year, constructorId ORDER BY count(*) DESC, cause) = 1),
t AS (SELECT year, constructorId, count(*) AS entries, count(cause) AS failures, count(cause) / count(*) AS rate, sum(laps) / nullif(count(cause), 0) AS per
      FROM x GROUP BY year, constructorId)
SELECT t.year, t.constructorId, entries, failures, rate, per, m.cause, rank() OVER (PARTITION BY t.year ORDER BY rate)
FROM t LEFT JOIN m ON m.year = t.year AND m.constructorId = t.constructorId
