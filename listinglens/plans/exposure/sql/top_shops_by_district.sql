WITH taken AS (
    SELECT row_id, district_cd, count(*) OVER (PARTITION BY district_cd) AS total
    FROM production JOIN strict_chain USING (neighborhood_cd)
)
SELECT district_cd,
    (row_number() OVER (PARTITION BY district_cd ORDER BY count(*) DESC, shop_no))::INT AS place,
    shop_no, shop_nm, count(*) AS requests, count(*) / total AS request_share
FROM taken JOIN hit USING (row_id) JOIN active_shop USING (shop_no)
GROUP BY district_cd, shop_no, shop_nm, total
QUALIFY place <= 10
