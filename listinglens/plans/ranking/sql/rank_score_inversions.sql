WITH scored AS (
    SELECT row_id, log_dt, logtype, rank, shop_no, ad_kind, score, doc ->> 'shopOpened' AS opened
    FROM appearance WHERE logtype IS NOT NULL AND score IS NOT NULL
)
SELECT a.log_dt, a.logtype, a.ad_kind, count(*) AS pairs,
    count(*) FILTER (a.score < b.score) AS inverted, avg((a.score < b.score)::INT) AS inversion_rate
FROM scored a JOIN scored b ON a.row_id = b.row_id AND a.rank < b.rank AND a.shop_no <> b.shop_no
    AND a.ad_kind IS NOT DISTINCT FROM b.ad_kind AND a.opened IS NOT DISTINCT FROM b.opened
GROUP BY ALL
