SELECT shop_nm, shop_no, franchise_no, local_ts, page, province_cd, district_cd, neighborhood_cd
FROM owner_pair
WHERE log_dt BETWEEN '2024-01-01' AND '2024-01-28'
    AND local_ts BETWEEN '2024-01-01 10:30:00' AND '2024-01-28 22:15:00'
GROUP BY ALL HAVING count(rank) = 0
