SELECT log_dt AS day, if(logtype = 'MarketCurationLog', logtype, l.label) AS label,
    count(*) AS requests
FROM production JOIN usage_labels l USING (logtype)
WHERE logtype <> 'CourierInquiryLog'
GROUP BY ALL
