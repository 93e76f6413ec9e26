SELECT strftime(local_ts, '%Y-%m-%d') AS day, strftime(local_ts, '%Y-%m-%d %H:%M') AS minute,
    strftime(local_ts, '%Y-%m-%d %H:%M:%S') AS second, count(*) AS requests
FROM production WHERE log_date IS NOT NULL GROUP BY ALL
