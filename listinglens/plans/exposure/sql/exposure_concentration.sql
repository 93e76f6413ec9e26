WITH exposed AS (
    SELECT rgn2_cd AS district_cd, ct_cd AS category_cd, shop_no,
        count(DISTINCT row_id) FILTER (logtype = 'MarketListingLog') AS n
    FROM active_shop LEFT JOIN appearance USING (shop_no) GROUP BY ALL
),
gaps AS (
    SELECT district_cd, category_cd, sum(abs(a.n - b.n)) / 2 AS gap
    FROM exposed a JOIN exposed b USING (district_cd, category_cd) GROUP BY ALL
)
SELECT district_cd, category_cd, count(*) AS active_shops, sum(n)::BIGINT AS exposure,
    max(n) / nullif(sum(n), 0) AS top_share, sum(n * n) / nullif(sum(n) * sum(n), 0) AS hhi,
    any_value(gap) / nullif(count(*) * sum(n), 0) AS gini
FROM exposed JOIN gaps USING (district_cd, category_cd)
GROUP BY ALL
