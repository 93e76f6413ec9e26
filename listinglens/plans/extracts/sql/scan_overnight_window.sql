SELECT log_dt, log_hour, local_ts, servicetype, logtype, request, resultshops
FROM production
WHERE log_dt IN ('2024-01-10', '2024-01-11')
    AND local_ts BETWEEN '2024-01-10 22:00:00' AND '2024-01-11 02:59:59'
