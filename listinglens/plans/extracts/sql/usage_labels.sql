SELECT logtype, count(*) AS requests,
    CASE WHEN logtype IN ('MarketListingLog', 'MarketRankListingLog', 'MarketFranchiseListingLog')
            THEN 'Market Listing'
        WHEN logtype = 'MarketSearchLog' THEN 'Market Search'
        WHEN logtype = 'MarketCurationLog' THEN 'Market Curation'
        WHEN logtype = 'CourierListingLog' THEN 'Courier Listing'
        WHEN logtype = 'CourierSearchLog' THEN 'Courier Search'
        ELSE logtype END AS label
FROM request_log GROUP BY logtype
