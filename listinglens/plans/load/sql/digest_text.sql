WITH item AS (
    SELECT day, 1 AS section, label AS title, requests AS n FROM usage_daily
    UNION ALL SELECT day, 2, title, peak FROM peak_rps
    UNION ALL SELECT day, 3, title, peak FROM peak_rpm
),
piece AS (
    SELECT day, section, true AS is_item, title,
        ' - ' || coalesce(title, 'None') || ': ' || coalesce(format('{:,}', n), 'n/a') AS line
    FROM item
    UNION ALL
    SELECT day, unnest([1, 2, 3]), false, NULL,
        chr(10) || unnest(['[App Request]', '[Max(RPS)]', '[Max(RPM)]'])
    FROM log_day
)
SELECT day, string_agg(line, chr(10) ORDER BY section, is_item, title NULLS LAST) AS message
FROM piece GROUP BY day
