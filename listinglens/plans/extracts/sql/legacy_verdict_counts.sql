SELECT shop_no, if(list_contains(results, shop_no), 'O', 'X') AS shown, count(*) AS requests
FROM (SELECT DISTINCT * EXCLUDE (log_dt) FROM legacy_pairs) GROUP BY ALL
