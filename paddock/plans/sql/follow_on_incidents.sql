SELECT l.left_ts, l.left_id, r.right_ts, r.right_id FROM (SELECT DISTINCT cmplnt_num AS left_id, try_strptime(cmplnt_fr_dt || ' ' || cmplnt_fr_tm, '%m/%d/%Y %H:%M:%S') AS left_ts FROM complaints
   WHERE boro_nm IN ('NORTHGATE', 'HARBORSIDE') AND try_strptime(cmplnt_fr_dt || ' ' || cmplnt_fr_tm, '%m/%d/%Y %H:%M:%S') IS NOT NULL AND year(try_strptime(cmplnt_fr_dt || ' ' || cmplnt_fr_tm, '%m/%d/%Y %H:%M:%S')) = 2015) l JOIN (SELECT DISTINCT cmplnt_num AS right_id, try_strptime(cmplnt_fr_dt || ' ' || cmplnt_fr_tm, '%m/%d/%Y %H:%M:%S') AS right_ts FROM complaints
   WHERE boro_nm IN ('EASTFIELD', 'WESTMARSH') AND try_strptime(cmplnt_fr_dt || ' ' || cmplnt_fr_tm, '%m/%d/%Y %H:%M:%S') IS NOT NULL AND year(try_strptime(cmplnt_fr_dt || ' ' || cmplnt_fr_tm, '%m/%d/%Y %H:%M:%S')) = 2015) r
ON r.right_ts >= l.left_ts AND r.right_ts <= l.left_ts + INTERVAL 2 HOUR AND CAST(l.left_ts AS DATE) = CAST(r.right_ts AS DATE)
