SELECT log_dt,
    CASE logtype WHEN 'MarketListingLog' THEN 'Market listing'
        WHEN 'MarketRankListingLog' THEN 'Top-shop ranking'
        WHEN 'MarketSearchLog' THEN 'Market search'
        WHEN 'MarketFranchiseListingLog' THEN 'Franchise'
        ELSE logtype END AS label,
    count(logtype) AS requests
FROM production
WHERE servicetype = 'MARKET' AND log_dt BETWEEN '2024-01-06' AND '2024-01-20'
GROUP BY log_dt, logtype
