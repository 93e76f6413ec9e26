WITH merged AS (
    SELECT shop_no, max(detail) AS detail FROM listing_pair WHERE log_date IS NOT NULL
    GROUP BY shop_no, local_ts, neighborhood_cd, page
)
SELECT shop_no, detail, count(*) AS requests FROM merged WHERE detail IS NOT NULL GROUP BY ALL
