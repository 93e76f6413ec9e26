WITH carried AS (
    SELECT shop_no, local_ts::DATE AS day, doc ->> 'shopOpened' AS opened,
        unnest(['temporary', 'regular']) AS closure,
        unnest([doc ->> '$.temporaryCloseDate.startAt', doc ->> '$.closeDate.startAt'])
            AS start_text,
        unnest([doc ->> '$.temporaryCloseDate.finishAt', doc ->> '$.closeDate.finishAt'])
            AS end_text
    FROM appearance
)
SELECT shop_no, closure,
    try_cast(regexp_extract(start_text, '^\d{4}-\d\d-\d\d$') AS DATE) AS start_date,
    try_cast(regexp_extract(end_text, '^\d{4}-\d\d-\d\d$') AS DATE) AS finish_date,
    count(*) AS appearances, count(*) FILTER (opened = 'true') AS marked_open
FROM carried
WHERE day >= start_date AND (end_text IS NULL OR day <= finish_date)
GROUP BY ALL
