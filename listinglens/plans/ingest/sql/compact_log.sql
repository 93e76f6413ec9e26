WITH moved AS (
    SELECT *, coalesce(local_ts::DATE, log_dt) AS true_day,
        coalesce(hour(local_ts)::INT, log_hour) AS true_hour
    FROM all_requests
)
SELECT true_day AS log_dt, true_hour AS log_hour, count(*) AS rows_in,
    count(*) FILTER (true_day <> m.log_dt OR true_hour IS DISTINCT FROM m.log_hour) AS refiled,
    count(DISTINCT row(log_date, env, servicetype, logtype, request, resultshops)) AS rows_out
FROM moved m GROUP BY true_day, true_hour
