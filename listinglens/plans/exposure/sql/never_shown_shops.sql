SELECT shop_no, shop_nm, rgn2_cd, ct_cd, coalesce(n, 0) AS eligible_requests
FROM active_shop
ANTI JOIN appearance USING (shop_no)
LEFT JOIN (
    SELECT shop_no, count(*) AS n FROM eligible_pair
    WHERE env = 'RELEASE' AND logtype = 'MarketListingLog' GROUP BY ALL
) USING (shop_no)
