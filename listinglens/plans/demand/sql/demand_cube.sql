WITH placed AS (
    SELECT log_dt, category_cd,
        unnest(['all', 'province', 'district', 'neighborhood']) AS level,
        unnest([NULL, province_cd, district_cd, neighborhood_cd]) AS region_cd
    FROM production JOIN strict_chain USING (neighborhood_cd) JOIN used_category USING (category_cd)
    WHERE servicetype = 'MARKET' AND logtype <> 'MarketSearchLog'
)
SELECT log_dt, level, region_cd, category_cd, count(*) AS requests
FROM placed GROUP BY log_dt, level, region_cd, ROLLUP (category_cd)
