WITH lists AS (
    SELECT row_id, count(shop_no) < count(*) AS has_bad,
        count(DISTINCT shop_no) < count(shop_no) AS has_twice
    FROM all_elements GROUP BY row_id
)
SELECT log_dt, count(*) AS total,
    count(*) - count(
        DISTINCT row(log_hour, log_date, env, servicetype, logtype, request, resultshops)
    ) AS repeats,
    count(*) FILTER (env IS NULL OR env NOT IN ('RELEASE', 'TEST')) AS bad_env,
    count(*) FILTER (logtype IS NULL OR servicetype IS NULL) AS no_type,
    count(*) FILTER (log_hour IS NULL OR log_hour NOT BETWEEN 0 AND 23) AS bad_hour,
    count(*) FILTER (log_date IS NULL) AS no_time,
    count(*) FILTER (local_ts::DATE <> log_dt) AS wrong_day,
    count(*) FILTER (json_type(if(json_valid(request), request, NULL)) IS DISTINCT FROM 'OBJECT')
        AS bad_body,
    count(*) FILTER (list_length = 0) AS no_results,
    count(*) FILTER (has_bad) AS bad_element,
    count(*) FILTER (has_twice) AS shop_twice
FROM all_requests LEFT JOIN lists USING (row_id)
GROUP BY log_dt
