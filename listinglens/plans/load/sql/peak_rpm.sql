WITH counted AS (
    SELECT log_dt AS day, service, family,
        count(log_date) OVER (PARTITION BY log_dt, bucket) AS overall,
        count(log_date) OVER (PARTITION BY log_dt, bucket, service) AS of_service,
        count(log_date) OVER (PARTITION BY log_dt, bucket, service, family) AS of_family
    FROM (SELECT *, date_trunc('minute', log_date) AS bucket FROM production)
    WHERE log_hour BETWEEN 0 AND 23
),
titled AS (
    SELECT day, unnest(['Total', service, service || ' ' || family]) AS title,
        unnest([overall, of_service, of_family]) AS n
    FROM counted
    UNION ALL SELECT day, 'Total', NULL FROM log_day
)
SELECT day, title, max(n) AS peak FROM titled GROUP BY ALL
