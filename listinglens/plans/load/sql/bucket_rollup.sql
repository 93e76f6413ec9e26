WITH r AS (
    SELECT date_trunc('second', log_date) AS second_ts, service, family
    FROM production WHERE log_date IS NOT NULL
)
SELECT second_ts, 'family' AS level, service, family, count(*) AS requests FROM r GROUP BY ALL
UNION ALL
SELECT second_ts, 'service', service, NULL, count(*) FROM r GROUP BY second_ts, service
UNION ALL
SELECT second_ts, 'total', NULL, NULL, count(*) FROM r GROUP BY second_ts
