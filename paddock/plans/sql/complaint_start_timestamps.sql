SELECT cmplnt_num, cmplnt_fr_dt, cmplnt_fr_tm, try_strptime(cmplnt_fr_dt || ' ' || cmplnt_fr_tm, '%m/%d/%Y %H:%M:%S') AS start_ts, CAST(year(try_strptime(cmplnt_fr_dt || ' ' || cmplnt_fr_tm, '%m/%d/%Y %H:%M:%S')) AS INTEGER) AS start_year FROM complaints
