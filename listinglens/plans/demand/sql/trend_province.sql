SELECT province_nm, log_dt, count(*) AS requests
FROM production r JOIN province_rows p ON p.neighborhood_cd = r.scanned_neighborhood
WHERE servicetype = 'MARKET' AND logtype <> 'MarketSearchLog'
    AND log_dt BETWEEN '2024-01-13' AND '2024-01-20'
GROUP BY ALL
