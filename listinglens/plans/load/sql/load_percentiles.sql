WITH busy AS (
    SELECT local_ts::DATE AS day, servicetype, hour(local_ts) * 60 + minute(local_ts) AS slot,
        count(*) AS n
    FROM production WHERE log_date IS NOT NULL GROUP BY ALL
),
grid AS (SELECT *, unnest(range(1440)) AS slot FROM (SELECT DISTINCT day, servicetype FROM busy)),
days AS (
    SELECT g.day, g.servicetype, list_sort(list(coalesce(n, 0))) AS counts,
        sum(n) / 1440 AS mean_rpm, count(*) - count(n) AS idle_minutes
    FROM grid g LEFT JOIN busy b
        ON b.day = g.day AND b.slot = g.slot AND b.servicetype IS NOT DISTINCT FROM g.servicetype
    GROUP BY ALL
)
SELECT day, servicetype, counts[720] AS p50, counts[1368] AS p95, counts[1426] AS p99,
    counts[1440] AS peak, mean_rpm, idle_minutes
FROM days
