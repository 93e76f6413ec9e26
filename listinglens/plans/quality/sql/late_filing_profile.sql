WITH delayed AS (
    SELECT local_ts::DATE AS day,
        date_diff('hour', local_ts, log_dt + to_hours(log_hour)) AS delay_hours,
        cume_dist() OVER (PARTITION BY day ORDER BY delay_hours) AS share_filed
    FROM production WHERE log_hour BETWEEN 0 AND 23 AND log_date IS NOT NULL
)
SELECT day, delay_hours, count(*) AS requests, share_filed FROM delayed GROUP BY ALL
