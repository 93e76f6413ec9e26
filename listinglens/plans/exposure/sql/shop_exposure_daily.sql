SELECT shop_no, log_dt, count(*) AS eligible_requests, count(rank) AS shown_requests,
    count(rank) / count(*) AS show_rate, min(rank) AS best_rank, avg(rank) AS mean_rank
FROM listing_pair GROUP BY ALL
