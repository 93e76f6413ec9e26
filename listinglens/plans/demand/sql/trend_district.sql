SELECT log_dt, district_nm, count(district_nm) AS requests
FROM production r JOIN district_rows d ON d.neighborhood_cd = r.scanned_neighborhood
WHERE servicetype = 'COURIER' AND logtype = 'CourierListingLog'
    AND log_dt BETWEEN '2024-01-06' AND '2024-01-20'
GROUP BY ALL
