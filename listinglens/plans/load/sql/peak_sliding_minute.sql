WITH loads AS (
    SELECT local_ts::DATE AS day, servicetype, local_ts,
        count(*) OVER (
            PARTITION BY servicetype ORDER BY epoch_us(local_ts)
            RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW
        ) AS in_span,
        count(*) OVER (PARTITION BY servicetype, date_trunc('minute', local_ts)) AS in_minute
    FROM production WHERE log_date IS NOT NULL
)
SELECT day, servicetype, max(in_span) AS peak,
    first(local_ts ORDER BY in_span DESC, local_ts) AS peak_end, max(in_minute) AS clock_peak
FROM loads GROUP BY ALL
