SELECT shop_no, neighborhood_cd, count(DISTINCT row(local_ts, page, shop_ids)) AS requests
FROM listing_pair JOIN id_list USING (row_id) WHERE log_date IS NOT NULL GROUP BY ALL
