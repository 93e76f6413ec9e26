SELECT log_dt AS day, servicetype, logtype,
    count(*) AS requests, min(log_date) AS first_ts, max(log_date) AS last_ts
FROM production GROUP BY ALL
