SELECT shop_no, count(DISTINCT row(local_ts, neighborhood_cd, page)) AS requests
FROM listing_pair WHERE log_date IS NOT NULL AND times < list_length GROUP BY ALL
