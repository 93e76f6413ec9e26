SELECT * FROM request_log WHERE log_dt BETWEEN '2024-01-06' AND '2024-01-20'
