SELECT franchise_no, province_cd, count(DISTINCT row_id) AS requests,
    count(DISTINCT row_id) FILTER (shop_no IS NOT NULL) AS answered,
    count(DISTINCT shop_no) AS shops_shown,
    count(DISTINCT neighborhood_cd) AS neighborhoods,
    count(DISTINCT neighborhood_cd) - count(DISTINCT neighborhood_cd) FILTER (shop_no IS NOT NULL)
        AS unserved_neighborhoods
FROM production JOIN loose_chain USING (neighborhood_cd) LEFT JOIN hit USING (row_id)
WHERE logtype = 'MarketFranchiseListingLog' AND franchise_no IS NOT NULL
GROUP BY ALL
