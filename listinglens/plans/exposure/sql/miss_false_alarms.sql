WITH merged AS (
    SELECT shop_no, bool_or(times < list_length) AS reported, bool_or(times > 0) AS shown
    FROM listing_pair WHERE local_ts IS NOT NULL
    GROUP BY shop_no, neighborhood_cd, local_ts, page
)
SELECT shop_no, count(*) AS eligible_requests,
    count(*) FILTER (reported) AS reported_misses,
    count(*) FILTER (NOT shown) AS true_misses,
    avg(shown::INT) FILTER (reported) AS false_alarm_rate
FROM merged GROUP BY ALL
