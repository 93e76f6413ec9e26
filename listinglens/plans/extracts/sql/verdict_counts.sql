WITH merged AS (
    SELECT shop_no, max(rank) AS place FROM listing_pair WHERE log_date IS NOT NULL
    GROUP BY shop_no, local_ts, neighborhood_cd, page
)
SELECT shop_no, if(place IS NULL, 'X', 'O') AS shown, coalesce(place, -99) AS rank,
    count(*) AS requests
FROM merged GROUP BY ALL
