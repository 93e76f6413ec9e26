SELECT shop_nm, shop_no, franchise_no, ct_cd AS shop_category_cd,
    any_value(shop_region) AS shop_region, if(count(rank) > 0, 'O', 'X') AS shown,
    coalesce(max(rank), -99) AS rank, local_ts, page, any_value(user_region) AS user_region,
    max(detail) AS detail
FROM owner_pair JOIN shop_region_maps USING (shop_no) JOIN user_region_maps USING (neighborhood_cd)
WHERE log_dt BETWEEN '2024-01-01' AND '2024-01-28' AND log_hour BETWEEN 0 AND 23
    AND local_ts BETWEEN '2024-01-01 00:00:00' AND '2024-01-28 23:59:59'
GROUP BY shop_nm, shop_no, franchise_no, ct_cd, neighborhood_cd, local_ts, page
