SELECT log_dt, logtype, count(logtype) AS requests FROM production GROUP BY ALL
