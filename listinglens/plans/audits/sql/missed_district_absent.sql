SELECT local_ts, shop_no, shop_nm, category_cd, category_nm, province_nm, district_nm,
    neighborhood_cd, neighborhood_nm, page
FROM listing_pair
WHERE log_dt BETWEEN '2024-01-01' AND '2024-01-28'
    AND local_ts BETWEEN '2024-01-01 00:00:00' AND '2024-01-28 23:59:59'
GROUP BY ALL HAVING count(rank) = 0
