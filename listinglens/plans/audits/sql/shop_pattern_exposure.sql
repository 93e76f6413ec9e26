WITH listing AS (
    SELECT unnest(list_distinct(resultshops)) AS shop_no, log_date, 'legacy' AS source
    FROM legacy_log WHERE env = 'RELEASE'
    UNION ALL
    SELECT shop_no, log_date, 'current' FROM production JOIN hit USING (row_id)
)
SELECT shop_no, shop_nm, shop_owner_no,
    count(*) FILTER (source = 'legacy') AS legacy_requests,
    count(*) FILTER (source = 'current') AS current_requests,
    max(log_date) + INTERVAL 9 HOUR AS last_listed
FROM kitchen_shops LEFT JOIN listing USING (shop_no)
GROUP BY ALL
