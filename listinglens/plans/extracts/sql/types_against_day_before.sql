SELECT t.*, y.requests AS day_before
FROM frequent_types t
LEFT JOIN frequent_types y ON y.logtype = t.logtype AND y.log_dt = t.log_dt - 1
