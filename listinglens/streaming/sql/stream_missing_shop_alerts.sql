SELECT shop_no, local_ts::DATE AS day, count(*) AS missed_requests,
    min(local_ts) AS first_missed, max(local_ts) AS last_missed
FROM listing_pair WHERE log_date IS NOT NULL
GROUP BY ALL HAVING count(*) >= 3 AND count(rank) = 0
