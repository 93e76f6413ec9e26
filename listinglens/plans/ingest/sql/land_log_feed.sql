WITH parsed AS (
    SELECT line_id, json_type(doc) AS kind, json_type(doc -> 'resultshops') AS list_kind,
        CASE WHEN regexp_full_match(doc ->> 'log_date',
                '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?')
            THEN try_cast(doc ->> 'log_date' AS TIMESTAMP) END AS log_date,
        doc ->> 'env' AS env, doc ->> 'servicetype' AS servicetype, doc ->> 'logtype' AS logtype,
        doc ->> 'request' AS request,
        CASE WHEN list_kind = 'ARRAY' THEN doc ->> '$.resultshops[*]' END AS resultshops
    FROM (SELECT line_id, CASE WHEN json_valid(payload) THEN payload END AS doc FROM log_feed)
),
checked AS (
    SELECT *, CASE WHEN kind IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN log_date IS NULL THEN 'bad_time'
        WHEN list_kind NOT IN ('NULL', 'ARRAY') THEN 'bad_list' END AS problem
    FROM parsed
),
landed AS (
    SELECT min(line_id) AS line_id, (log_date + INTERVAL 9 HOUR)::DATE AS log_dt,
        hour(log_date + INTERVAL 9 HOUR)::INT AS log_hour,
        log_date, env, servicetype, logtype, request, resultshops
    FROM checked WHERE problem IS NULL GROUP BY ALL
)
SELECT c.line_id, coalesce(problem, if(l.line_id IS NULL, 'repeat', 'landed')) AS status,
    l.* EXCLUDE (line_id)
FROM checked c LEFT JOIN landed l ON l.line_id = c.line_id
