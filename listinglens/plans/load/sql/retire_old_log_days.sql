SELECT 'usage_daily' AS report, day, label AS title, requests AS figure FROM usage_daily
UNION ALL SELECT 'peak_rps', day, title, peak FROM peak_rps
UNION ALL SELECT 'peak_rpm', day, title, peak FROM peak_rpm
UNION ALL
SELECT 'stored_rows', log_dt, if(log_dt < DATE '2024-01-28' - 14, 'archive', 'live'), count(*)
FROM request_log GROUP BY log_dt
