WITH c AS (
WITH x AS (SELECT x.driverId, r.year, x.grid, CASE WHEN regexp_full_match(x.position, '[0-9]+(\.[0-9]*)?') THEN CAST(trunc(CAST(x.position AS DOUBLE)) AS INTEGER) END AS p FROM results x LEFT JOIN races r ON r.raceId = x.raceId WHERE x.driverId IN (SELECT driverId FROM results GROUP BY driverId HAVING count(*) FILTER (WHERE statusId = 1) >= 5)),
ps AS (SELECT driverId, year, count(*) AS n, max(CASE WHEN grid = 1 THEN 1 ELSE 0 END) AS poleS,
              max(CASE WHEN p = 1 THEN 1 ELSE 0 END) AS winS FROM x GROUP BY driverId, year),
t AS (SELECT driverId, count(*) AS rows, count(*) FILTER (WHERE grid IN (1, 2)) AS frontRows,
             count(*) FILTER (WHERE grid = 1) AS poles, count(*) FILTER (WHERE p = 1) AS wins,
             count(*) FILTER (WHERE p BETWEEN 1 AND 3) AS podiums, sum(grid) AS gs, count(grid) AS gn,
             sum(p) AS psum, count(p) AS pn FROM x GROUP BY driverId),
s AS (SELECT driverId, sum(n * poleS) AS poleRows, sum(n * winS) AS winRows FROM ps GROUP BY driverId)
SELECT t.driverId, t.rows, t.frontRows, t.poles, t.wins, t.podiums,
       CASE WHEN (t.rows) > 0 THEN CAST(sign(t.frontRows) * ((2 * abs(CAST(t.frontRows AS BIGINT)) * 10000 + CAST(t.rows AS BIGINT)) // (2 * CAST(t.rows AS BIGINT))) AS DOUBLE) / 100 END AS firstRowChance, CASE WHEN (t.rows) > 0 THEN CAST(sign(t.poles) * ((2 * abs(CAST(t.poles AS BIGINT)) * 10000 + CAST(t.rows AS BIGINT)) // (2 * CAST(t.rows AS BIGINT))) AS DOUBLE) / 100 END AS poleChance,
       CASE WHEN (t.rows) > 0 THEN CAST(sign(t.wins) * ((2 * abs(CAST(t.wins AS BIGINT)) * 10000 + CAST(t.rows AS BIGINT)) // (2 * CAST(t.rows AS BIGINT))) AS DOUBLE) / 100 END AS victoryChance, CASE WHEN (t.rows) > 0 THEN CAST(sign(t.podiums) * ((2 * abs(CAST(t.podiums AS BIGINT)) * 10000 + CAST(t.rows AS BIGINT)) // (2 * CAST(t.rows AS BIGINT))) AS DOUBLE) / 100 END AS podiumChance,
       CASE WHEN (t.gn) > 0 THEN CAST(sign(t.gs) * ((2 * abs(CAST(t.gs AS BIGINT)) * 100 + CAST(t.gn AS BIGINT)) // (2 * CAST(t.gn AS BIGINT))) AS DOUBLE) / 100 END AS avgGridStart, CASE WHEN (t.pn) > 0 THEN CAST(sign(t.psum) * ((2 * abs(CAST(t.psum AS BIGINT)) * 100 + CAST(t.pn AS BIGINT)) // (2 * CAST(t.pn AS BIGINT))) AS DOUBLE) / 100 END AS avgFinish,
       CASE WHEN (t.rows) > 0 THEN CAST(sign(s.poleRows) * ((2 * abs(CAST(s.poleRows AS BIGINT)) * 10000 + CAST(t.rows AS BIGINT)) // (2 * CAST(t.rows AS BIGINT))) AS DOUBLE) / 100 END AS percSeasonsWithPole, CASE WHEN (t.rows) > 0 THEN CAST(sign(s.winRows) * ((2 * abs(CAST(s.winRows AS BIGINT)) * 10000 + CAST(t.rows AS BIGINT)) // (2 * CAST(t.rows AS BIGINT))) AS DOUBLE) / 100 END AS percSeasonsWithWins
FROM t JOIN s ON s.driverId = t.driverId
),
k AS (SELECT driverId,
   CAST(rank() OVER (ORDER BY firstRowChance DESC NULLS LAST) AS INTEGER) AS rankFRC,
   CAST(rank() OVER (ORDER BY poles DESC NULLS LAST) AS INTEGER) AS rankTPP,
   CAST(rank() OVER (ORDER BY poleChance DESC NULLS LAST) AS INTEGER) AS rankPoleC,
   CAST(rank() OVER (ORDER BY percSeasonsWithPole DESC NULLS LAST) AS INTEGER) AS rankPSWP,
   CAST(rank() OVER (ORDER BY percSeasonsWithWins DESC NULLS LAST) AS INTEGER) AS rankPSWW,
   CAST(rank() OVER (ORDER BY podiumChance DESC NULLS LAST) AS INTEGER) AS rankPC,
   CAST(rank() OVER (ORDER BY avgGridStart ASC NULLS FIRST) AS INTEGER) AS rankAGS,
   CAST(rank() OVER (ORDER BY avgFinish ASC NULLS FIRST) AS INTEGER) AS rankAF FROM c),
s AS (SELECT *, (rankFRC + rankTPP + rankPoleC + rankPSWP + rankPSWW + rankPC + rankAGS + rankAF) / 8.0 AS stats FROM k)
SELECT *, CAST(rank() OVER (ORDER BY stats ASC NULLS FIRST) AS INTEGER) AS rank FROM s
