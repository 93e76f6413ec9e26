SELECT log_dt, category_nm, count(*) AS requests
FROM production r
JOIN province_rows p ON p.neighborhood_cd = r.scanned_neighborhood
JOIN category_rows k ON k.category_cd = r.scanned_category
WHERE servicetype = 'MARKET' AND logtype <> 'MarketSearchLog' AND category_nm IS NOT NULL
    AND (province_nm = 'Avrelia' OR province_cd = '')
    AND log_dt BETWEEN '2024-01-13' AND '2024-01-20'
GROUP BY ALL
