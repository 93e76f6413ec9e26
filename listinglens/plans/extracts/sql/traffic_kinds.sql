SELECT env, servicetype, logtype, count(*) AS requests FROM request_log GROUP BY ALL ORDER BY ALL
