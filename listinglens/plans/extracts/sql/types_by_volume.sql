SELECT * FROM type_counts ORDER BY log_dt, requests DESC, logtype
