SELECT servicetype, logtype, count(*) AS requests, service || ' ' || family AS title
FROM all_requests GROUP BY ALL
