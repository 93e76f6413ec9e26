WITH kinds AS (
    SELECT shop_no, log_dt, coalesce(ad_kind, 'NONE') AS kind, count(*) AS n
    FROM appearance GROUP BY ALL
),
days AS (
    SELECT shop_no, log_dt, first(kind ORDER BY n DESC, kind) AS ad_kind, sum(n) AS n
    FROM kinds GROUP BY ALL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY shop_no ORDER BY log_dt)
        - row_number() OVER (PARTITION BY shop_no, ad_kind ORDER BY log_dt) AS run
    FROM days
)
SELECT shop_no, min(log_dt) AS first_day, max(log_dt) AS last_day, ad_kind, count(*) AS days_seen,
    sum(n)::BIGINT AS appearances
FROM runs GROUP BY shop_no, ad_kind, run
