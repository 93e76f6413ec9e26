SELECT local_ts, request, resultshops AS results, count(*) AS requests
FROM production WHERE logtype = 'MarketListingLog' AND list_length > 0 AND log_date IS NOT NULL
GROUP BY ALL
