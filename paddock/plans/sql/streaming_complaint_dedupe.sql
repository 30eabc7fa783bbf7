SELECT cmplnt_num, count(*) AS arrivals, max(CAST(try_strptime(rpt_dt, '%m/%d/%Y') AS DATE)) AS latestReport FROM complaints GROUP BY cmplnt_num
