SELECT servicetype, count(*) AS requests, service FROM all_requests GROUP BY ALL
