WITH demand AS (
    SELECT district_cd, category_cd, count(*) AS asked
    FROM production JOIN strict_chain USING (neighborhood_cd)
    WHERE logtype IN ('MarketListingLog', 'CourierListingLog') GROUP BY ALL
),
supply AS (
    SELECT rgn2_cd AS district_cd, ct_cd AS category_cd, count(*) AS offered
    FROM active_shop WHERE rgn2_cd IS NOT NULL GROUP BY ALL
)
SELECT district_cd, category_cd, coalesce(asked, 0) AS requests,
    coalesce(offered, 0) AS active_shops, coalesce(asked, 0) / offered AS requests_per_shop
FROM demand FULL JOIN supply USING (district_cd, category_cd)
WHERE category_cd IN (SELECT category_cd FROM active_category)
