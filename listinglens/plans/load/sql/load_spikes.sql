WITH per_minute AS (
    SELECT date_trunc('minute', local_ts) AS minute_ts, count(*) AS n
    FROM production WHERE log_date IS NOT NULL GROUP BY ALL
),
high AS (
    SELECT *, coalesce(sum(n) OVER (
        ORDER BY minute_ts
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ), 0) AS hour_before
    FROM per_minute QUALIFY n >= 3 AND n * 60 > 5 * hour_before
)
SELECT min(minute_ts) AS first_minute, max(minute_ts) AS last_minute, sum(n)::BIGINT AS requests,
    max(n) AS peak_rpm, arg_min(hour_before, minute_ts) / 60 AS baseline
FROM (SELECT *, minute_ts - to_minutes(row_number() OVER (ORDER BY minute_ts)) AS run FROM high)
GROUP BY run
