WITH typed AS (
    SELECT row_id, neighborhood_cd, date_trunc('week', log_dt)::DATE AS week_start,
        (CASE WHEN json_valid(request) THEN request END) ->> '$.keyword' AS keyword
    FROM production
    WHERE logtype IN ('MarketSearchLog', 'CourierSearchLog') AND page_offset = 0
),
search AS (
    SELECT *, translate(trim(regexp_replace(keyword, '[ \t\r\n]+', ' ', 'g'), ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
    FROM typed WHERE term <> ''
),
weekly AS (
    SELECT term, week_start, count(*) AS searches,
        count(*) FILTER (row_id NOT IN (SELECT row_id FROM hit)) AS unanswered,
        count(DISTINCT neighborhood_cd) AS neighborhoods
    FROM search GROUP BY term, week_start
),
leader AS (
    SELECT term, week_start, first(shop_no ORDER BY n DESC, shop_no) AS top_shop
    FROM (
        SELECT term, week_start, shop_no, count(*) AS n
        FROM search JOIN hit USING (row_id) GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT w.*, coalesce(earlier.searches, 0) AS week_before, top_shop
FROM weekly w
LEFT JOIN leader USING (term, week_start)
LEFT JOIN weekly earlier ON earlier.term = w.term AND earlier.week_start = w.week_start - 7
