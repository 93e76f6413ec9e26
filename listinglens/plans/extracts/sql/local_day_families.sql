SELECT logtype, count(*) AS requests, family FROM all_requests GROUP BY ALL
