SELECT shop_nm, shop_no, franchise_no, any_value(shop_region) AS shop_region, 'X' AS shown,
    local_ts, page, any_value(user_region) AS user_region
FROM owner_pair JOIN shop_region_maps USING (shop_no) JOIN user_region_maps USING (neighborhood_cd)
WHERE times < list_length
    AND log_dt BETWEEN '2024-01-01' AND '2024-01-28' AND log_hour BETWEEN 10 AND 22
    AND local_ts BETWEEN '2024-01-01 10:30:00' AND '2024-01-28 22:15:00'
GROUP BY shop_nm, shop_no, franchise_no, neighborhood_cd, local_ts, page
