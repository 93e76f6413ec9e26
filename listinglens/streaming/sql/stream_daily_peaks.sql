WITH titled AS (
    SELECT local_ts::DATE AS day, unnest(['Total', service]) AS title,
        date_trunc('second', local_ts) AS second_ts, date_trunc('minute', local_ts) AS minute_ts
    FROM production WHERE log_date IS NOT NULL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY title, second_ts) AS rps,
        count(*) OVER (PARTITION BY title, minute_ts) AS rpm
    FROM titled
)
SELECT day, title,
    max(rps) AS peak_rps, first(second_ts ORDER BY rps DESC, second_ts) AS peak_second,
    max(rpm) AS peak_rpm, first(minute_ts ORDER BY rpm DESC, minute_ts) AS peak_minute
FROM counted GROUP BY ALL
