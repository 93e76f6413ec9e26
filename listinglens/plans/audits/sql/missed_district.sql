SELECT DISTINCT local_ts, shop_no, shop_nm, 'X' AS shown, category_cd, category_nm, province_nm,
    district_nm, neighborhood_cd, neighborhood_nm, page, resultshops AS results
FROM listing_pair
WHERE times < list_length
    AND log_dt BETWEEN '2024-01-15' AND '2024-01-21' AND log_hour BETWEEN 11 AND 13
    AND local_ts BETWEEN '2024-01-15 11:30:00' AND '2024-01-21 13:29:59'
