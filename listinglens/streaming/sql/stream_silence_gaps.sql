SELECT servicetype, lag(local_ts) OVER (PARTITION BY servicetype ORDER BY local_ts) AS silent_from,
    local_ts AS silent_to, date_sub('millisecond', silent_from, silent_to) AS silent_ms
FROM production WHERE servicetype IN ('MARKET', 'COURIER') AND log_date IS NOT NULL
QUALIFY silent_to > silent_from + INTERVAL 10 MINUTE
