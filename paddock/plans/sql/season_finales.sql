SELECT r.year, r.raceId, r.round FROM races r JOIN (SELECT year, max(round) AS mr FROM races GROUP BY year) m ON r.year = m.year AND r.round = m.mr
