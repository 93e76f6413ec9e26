SELECT * FROM request_log WHERE log_dt = '2024-01-20' AND log_hour BETWEEN 0 AND 23
