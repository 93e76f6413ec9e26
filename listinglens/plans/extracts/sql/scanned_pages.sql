SELECT nullif(regexp_extract(request, 'page(\W+\{.+\})', 1), '')[3:] AS page, count(*) AS requests
FROM request_log GROUP BY ALL
