WITH x AS (SELECT driverId, grid, statusId, CASE WHEN regexp_full_match(position, '[0-9]+(\.[0-9]*)?') THEN CAST(trunc(CAST(position AS DOUBLE)) AS BIGINT) END AS p FROM results),
t AS (SELECT driverId, count(*) AS n, count(*) FILTER (WHERE grid IN (1, 2)) AS f, count(*) FILTER (WHERE grid = 1) AS g,
             count(*) FILTER (WHERE p = 1) AS w, count(*) FILTER (WHERE p BETWEEN 1 AND 3) AS o,
             CAST(sum(grid) AS BIGINT) AS gs, count(grid) AS gn, CAST(sum(p) AS BIGINT) AS ps, count(p) AS pn
      FROM x GROUP BY driverId HAVING count(*) FILTER (WHERE statusId = 1) >= 5),
c AS (SELECT driverId, (20000 * f + n) // (2 * n) / 100 AS firstRowChance, (20000 * g + n) // (2 * n) / 100 AS poleChance,
             (20000 * w + n) // (2 * n) / 100 AS victoryChance, (20000 * o + n) // (2 * n) / 100 AS podiumChance,
             CASE WHEN gn > 0 THEN (200 * gs + gn) // (2 * gn) / 100 END AS avgGridStart,
             CASE WHEN pn > 0 THEN (200 * ps + pn) // (2 * pn) / 100 END AS avgFinish FROM t),
s AS (SELECT driverId, [firstRowChance, poleChance, victoryChance, podiumChance, coalesce(-avgGridStart, -1e9), coalesce(-avgFinish, -1e9)] AS v FROM c),
b AS (SELECT a.driverId AS winner, z.driverId AS loser FROM s a JOIN s z
      ON a.v[1] >= z.v[1] AND a.v[2] >= z.v[2] AND a.v[3] >= z.v[3] AND a.v[4] >= z.v[4] AND a.v[5] >= z.v[5] AND a.v[6] >= z.v[6] AND a.v <> z.v)
SELECT c.*, (SELECT count(*) FROM b WHERE winner = c.driverId) AS beaten FROM c WHERE driverId NOT IN (SELECT loser FROM b)
