WITH both_logs AS (
    SELECT 'legacy' AS log_format, * EXCLUDE (resultshops), resultshops AS texts FROM legacy_log
    UNION ALL
    SELECT 'json', * EXCLUDE (resultshops),
        [json_extract_string(if(json_valid(e), e, NULL), '$.shopNumber') FOR e IN resultshops]
    FROM request_log
)
SELECT * EXCLUDE (texts),
    [if(regexp_full_match(trim(t, ' '), '[0-9]+'), trim(t, ' '), NULL) FOR t IN texts] AS shop_ids,
    coalesce(len(shop_ids) - list_count(shop_ids), 0)::INT AS unreadable
FROM both_logs
