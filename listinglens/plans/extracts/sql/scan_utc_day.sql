SELECT * FROM request_log
WHERE log_dt IN ('2024-01-20', '2024-01-21') AND log_date::DATE = '2024-01-20'
