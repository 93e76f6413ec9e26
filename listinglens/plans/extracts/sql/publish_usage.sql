SELECT * FROM usage_daily
