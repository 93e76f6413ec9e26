SELECT log_dt, log_hour, local_ts, servicetype, logtype, request, resultshops
FROM production
WHERE log_dt BETWEEN '2024-01-15' AND '2024-01-21' AND log_hour BETWEEN 11 AND 13
    AND local_ts BETWEEN '2024-01-15 11:30:00' AND '2024-01-21 13:29:59'
