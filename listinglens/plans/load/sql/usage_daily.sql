SELECT log_dt AS day, label, count(*) AS requests
FROM production JOIN usage_labels USING (logtype)
WHERE log_hour BETWEEN 0 AND 23 AND logtype <> 'CourierInquiryLog'
GROUP BY ALL
