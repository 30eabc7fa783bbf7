SELECT resultId, fastestLapTime AS raw, CASE WHEN fastestLapTime = '\N' THEN 180000 WHEN regexp_full_match(fastestLapTime, '[0-9]{1,2}:[0-9]{2}\.[0-9]{3}') THEN CAST(regexp_extract(fastestLapTime, '^([0-9]{1,2}):', 1) AS BIGINT) * 60000 + CAST(regexp_extract(fastestLapTime, ':([0-9]{2})\.', 1) AS BIGINT) * 1000 + CAST(regexp_extract(fastestLapTime, '\.([0-9]{3})$', 1) AS BIGINT) END AS ms,
       CASE WHEN fastestLapTime IS NULL THEN 'null' WHEN fastestLapTime = '\N' THEN 'marker'
            WHEN regexp_full_match(fastestLapTime, '[0-9]{1,2}:[0-9]{2}\.[0-9]{3}') THEN 'valid' ELSE 'malformed' END AS kind
FROM results
