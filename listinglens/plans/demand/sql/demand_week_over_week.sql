WITH counts AS (
    SELECT district_cd, log_dt, count(*) AS n
    FROM production JOIN strict_chain USING (neighborhood_cd)
    WHERE logtype IN ('MarketListingLog', 'CourierListingLog') GROUP BY ALL
),
grid AS (
    SELECT district_cd,
        unnest((SELECT generate_series(min(log_dt), max(log_dt), INTERVAL 1 DAY) FROM counts))::DATE
            AS log_dt
    FROM (SELECT DISTINCT district_cd FROM counts)
),
series AS (
    SELECT district_cd, log_dt, coalesce(n, 0) AS requests
    FROM grid LEFT JOIN counts USING (district_cd, log_dt)
)
SELECT s.*, w.requests AS week_before, s.requests / nullif(w.requests, 0) AS week_ratio,
    (SELECT if(count(*) = 7, avg(p.requests), NULL) FROM series p
     WHERE p.district_cd = s.district_cd AND p.log_dt BETWEEN s.log_dt - 6 AND s.log_dt) AS mean_7d
FROM series s LEFT JOIN series w ON w.district_cd = s.district_cd AND w.log_dt = s.log_dt - 7
