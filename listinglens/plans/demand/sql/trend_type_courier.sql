SELECT log_dt,
    CASE logtype WHEN 'CourierListingLog' THEN 'Courier listing'
        WHEN 'CourierSearchLog' THEN 'Courier search'
        ELSE logtype END AS label,
    count(*) AS requests
FROM production
WHERE servicetype = 'COURIER' AND logtype <> 'CourierInquiryLog'
    AND log_dt BETWEEN '2024-01-06' AND '2024-01-20'
GROUP BY log_dt, logtype
