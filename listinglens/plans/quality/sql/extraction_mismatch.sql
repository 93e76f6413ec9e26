WITH readings AS (
    SELECT log_dt, unnest(['subRegionId4User', 'categoryId']) AS field_name,
        unnest([scanned_neighborhood, scanned_category]) AS scanned,
        unnest([neighborhood_cd, category_cd]) AS parsed
    FROM production
)
SELECT log_dt, field_name,
    CASE WHEN scanned = parsed THEN 'same' WHEN scanned <> parsed THEN 'differ'
        WHEN scanned IS NOT NULL THEN 'scan_only' WHEN parsed IS NOT NULL THEN 'json_only'
        ELSE 'neither' END AS outcome,
    count(*) AS requests
FROM readings GROUP BY ALL
