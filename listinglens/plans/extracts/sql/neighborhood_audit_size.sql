SELECT shop_no, count(*) AS requests
FROM (SELECT DISTINCT * EXCLUDE (log_dt) FROM legacy_pairs) GROUP BY ALL
