WITH owned AS (
    SELECT shop_owner_no, shop_no, row_id, neighborhood_cd,
        count(DISTINCT shop_no) OVER (PARTITION BY shop_owner_no, row_id) AS on_page
    FROM active_shop LEFT JOIN appearance USING (shop_no) WHERE shop_owner_no IS NOT NULL
)
SELECT shop_owner_no, count(DISTINCT shop_no) AS active_shops,
    count(DISTINCT shop_no) FILTER (row_id IS NOT NULL) AS shops_shown,
    count(row_id) AS appearances, count(DISTINCT row_id) AS requests,
    count(DISTINCT row_id) FILTER (on_page > 1) AS shared_requests,
    count(DISTINCT neighborhood_cd) AS neighborhoods
FROM owned GROUP BY ALL
