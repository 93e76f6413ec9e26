SELECT neighborhood_cd, category_cd, count(*) AS requests,
    count(*) FILTER (len(resultshops) = 0) AS empty_lists,
    count(*) FILTER (resultshops IS NULL) AS null_lists,
    count(*) FILTER (list_length = 0) / count(*) AS no_result_rate,
    count(DISTINCT log_dt) FILTER (list_length = 0) AS days_affected
FROM production
WHERE logtype IN ('MarketListingLog', 'CourierListingLog') AND page_offset = 0
    AND neighborhood_cd IS NOT NULL AND category_cd IS NOT NULL
GROUP BY ALL HAVING min(list_length) = 0
