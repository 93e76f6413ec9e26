SELECT date_trunc('minute', local_ts) AS minute_ts, servicetype, logtype, count(*) AS requests,
    count(*) FILTER (list_length = 0) AS without_results
FROM production WHERE log_date IS NOT NULL GROUP BY ALL
