SELECT source, day::VARCHAR AS day, count(*) AS row_count, coalesce(sum(amount), 0)::BIGINT AS total
FROM (
    SELECT 'request_log' AS source, log_dt AS day, len(resultshops) AS amount FROM request_log
    UNION ALL SELECT 'peak_rpm', day, peak FROM peak_rpm
    UNION ALL SELECT 'trend_category', log_dt, requests FROM trend_category
    UNION ALL SELECT 'exposure_district', local_ts::DATE, (shown = 'O')::INT FROM exposure_district
)
GROUP BY ALL
