SELECT x.resultId, x.statusId, s.status,
       CASE WHEN s.status IS NULL THEN NULL WHEN s.status = 'Finished' THEN 'finished'
            WHEN regexp_full_match(s.status, '\+[0-9]+ Laps?') THEN 'lapped'
            WHEN s.status = 'Disqualified' THEN 'disqualified' ELSE 'retired' END AS outcome
FROM results x LEFT JOIN finish_status s ON s.statusId = x.statusId
