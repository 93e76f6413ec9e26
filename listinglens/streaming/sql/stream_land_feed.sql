SELECT * EXCLUDE (line_id, status) FROM land_log_feed WHERE status = 'landed'
