SELECT date_trunc('second', log_date) AS bucket, servicetype, logtype, count(*) AS requests
FROM production GROUP BY ALL
