WITH pages AS (
    SELECT neighborhood_cd, category_cd, log_dt, list(DISTINCT shop_no) AS listed
    FROM appearance WHERE logtype = 'MarketListingLog' AND page_offset = 0 GROUP BY ALL
)
SELECT neighborhood_cd, category_cd, t.log_dt, len(list_intersect(t.listed, y.listed)) AS kept,
    len(t.listed) - kept AS entered, len(y.listed) - kept AS dropped,
    kept / (kept + entered + dropped) AS similarity
FROM pages t JOIN pages y USING (neighborhood_cd, category_cd)
WHERE y.log_dt = t.log_dt - 1
