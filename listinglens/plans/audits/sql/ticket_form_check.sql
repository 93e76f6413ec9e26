SELECT ticket_id,
    CASE WHEN start_ts IS NULL OR end_ts IS NULL THEN 'bad_time'
        WHEN start_ts > end_ts THEN 'reversed'
        WHEN concat(owner_no, shop_no) = '' THEN 'no_shop'
        ELSE 'ok' END AS status,
    start_ts::DATE AS start_day, hour(start_ts)::INT AS start_hour,
    start_ts - INTERVAL 9 HOUR AS start_utc,
    end_ts::DATE AS end_day, hour(end_ts)::INT AS end_hour, end_ts - INTERVAL 9 HOUR AS end_utc,
    CASE WHEN status IN ('ok', 'no_shop')
        THEN start_day <> end_day AND (start_hour > 0 OR end_hour < 23) END AS band_loses_hours
FROM form
