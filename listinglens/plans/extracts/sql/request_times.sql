SELECT log_dt, log_hour, log_date, local_ts FROM all_requests
