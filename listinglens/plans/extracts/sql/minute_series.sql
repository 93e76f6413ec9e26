WITH r AS (
    SELECT log_dt AS day, date_trunc('minute', log_date) AS minute_ts, service, family
    FROM production WHERE log_hour BETWEEN 0 AND 23
)
SELECT day, minute_ts, 'total' AS level, 'Total' AS title, count(minute_ts) AS requests
FROM r GROUP BY day, minute_ts
UNION ALL
SELECT day, minute_ts, 'service', service, count(minute_ts) FROM r GROUP BY day, minute_ts, service
UNION ALL
SELECT day, minute_ts, 'family', service || ' ' || family, count(minute_ts)
FROM r GROUP BY day, minute_ts, service, family
