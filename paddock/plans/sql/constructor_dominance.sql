SELECT cs.constructorId, c.name, count(*) AS totalChampWins, CAST(sum(cs.wins) AS BIGINT) AS totalRaceWins
FROM constructor_standings cs
JOIN (SELECT r.year, r.raceId, r.round FROM races r JOIN (SELECT year, max(round) AS mr FROM races GROUP BY year) m ON r.year = m.year AND r.round = m.mr) f ON cs.raceId = f.raceId
LEFT JOIN constructors c ON c.constructorId = cs.constructorId
WHERE f.year BETWEEN 1990 AND 1999 AND cs.position = 1
GROUP BY cs.constructorId, c.name
ORDER BY totalChampWins DESC, totalRaceWins DESC, cs.constructorId
