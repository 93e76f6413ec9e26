WITH listed AS (
    SELECT row_id, shop_no, rank, count(*) OVER (PARTITION BY shop_no) AS pages
    FROM production JOIN hit USING (row_id) WHERE logtype = 'MarketListingLog'
)
SELECT s.shop_no,
    (row_number() OVER (PARTITION BY s.shop_no ORDER BY count(*) DESC, r.shop_no))::INT AS place,
    r.shop_no AS rival_no, count(*) AS together, count(*) FILTER (r.rank < s.rank) AS rival_above,
    count(*) / (s.pages + r.pages - count(*)) AS overlap
FROM listed s JOIN listed r ON r.row_id = s.row_id AND r.shop_no <> s.shop_no
GROUP BY s.shop_no, r.shop_no, s.pages, r.pages
QUALIFY place <= 5
