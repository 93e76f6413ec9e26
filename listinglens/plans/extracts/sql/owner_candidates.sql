SELECT shop_no, district_cd,
    count(DISTINCT row(local_ts, neighborhood_cd, franchise_no, page, shop_ids)) AS requests
FROM owner_pair JOIN id_list USING (row_id)
WHERE log_dt BETWEEN '2024-01-01' AND '2024-01-28'
    AND local_ts BETWEEN '2024-01-01 00:00:00' AND '2024-01-28 23:59:59'
GROUP BY ALL
