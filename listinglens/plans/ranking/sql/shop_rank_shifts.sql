WITH weeks AS (
    SELECT shop_no, date_trunc('week', log_dt)::DATE AS week_start, count(*) AS appearances,
        median((page_offset + rank)::DOUBLE) AS median_rank
    FROM appearance WHERE logtype = 'MarketListingLog' AND page_offset IS NOT NULL GROUP BY ALL
)
SELECT w.*, w.median_rank - p.median_rank AS rank_change
FROM weeks w LEFT JOIN weeks p ON p.shop_no = w.shop_no AND p.week_start = w.week_start - 7
