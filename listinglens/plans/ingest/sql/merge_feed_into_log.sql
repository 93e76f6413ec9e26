WITH fresh AS (
    SELECT * EXCLUDE (log_dt, log_hour) FROM stream_land_feed
    EXCEPT
    SELECT log_date, env, servicetype, logtype, request, resultshops FROM request_log
),
merged AS (
    SELECT log_dt, log_hour, resultshops, false AS is_new FROM request_log
    UNION ALL
    SELECT (log_date + INTERVAL 9 HOUR)::DATE, hour(log_date + INTERVAL 9 HOUR)::INT,
        resultshops, true
    FROM fresh
)
SELECT log_dt, log_hour, count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS inserted, count(*) AS rows_after,
    sum(coalesce(len(resultshops), 0))::BIGINT AS elements_after
FROM merged GROUP BY ALL
