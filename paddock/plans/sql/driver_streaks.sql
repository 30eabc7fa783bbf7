WITH x AS (SELECT s.driverId, s.raceId, r.date, k.kind,
                  max(coalesce(CASE k.kind WHEN 'frontRow' THEN grid IN (1, 2) WHEN 'win' THEN try_cast(position AS INT) = 1
                                           WHEN 'podium' THEN try_cast(position AS INT) BETWEEN 1 AND 3 ELSE points > 0 END, false)) AS done
           FROM results s JOIN races r USING (raceId), (VALUES ('frontRow'), ('win'), ('podium'), ('points')) k(kind) GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY driverId, kind ORDER BY date, raceId) AS i FROM x),
g AS (SELECT *, i - row_number() OVER (PARTITION BY driverId, kind ORDER BY i) AS run FROM n WHERE done)
SELECT driverId, kind, count(*) AS length, arg_min(raceId, i), arg_max(raceId, i) FROM g GROUP BY driverId, kind, run
QUALIFY row_number() OVER (PARTITION BY driverId, kind ORDER BY count(*) DESC, min(i)) = 1
