WITH state AS (
    SELECT shop_no, '-infinity'::TIMESTAMP AS changed_at, 'I' AS change_kind,
        use_yn, block_yn, rgn2_cd, ct_cd
    FROM shops
    UNION ALL
    SELECT shop_no, changed_at, change_kind, use_yn, block_yn, rgn2_cd, ct_cd FROM shop_updates
    QUALIFY row_number() OVER (PARTITION BY shop_no, changed_at ORDER BY update_id DESC) = 1
),
miss AS (
    SELECT *, if(json_valid(request), request, NULL) ->> '$.page.size' AS page_size
    FROM eligible_pair
    WHERE env = 'RELEASE' AND logtype = 'MarketListingLog' AND page_offset = 0
        AND log_date IS NOT NULL AND rank IS NULL
)
SELECT miss.shop_no, log_dt,
    CASE WHEN change_kind = 'D' THEN 'deleted'
        WHEN use_yn IS DISTINCT FROM 'Y' OR block_yn IS DISTINCT FROM 'N' THEN 'inactive'
        WHEN rgn2_cd IS DISTINCT FROM district_cd OR ct_cd IS DISTINCT FROM category_cd THEN 'moved'
        WHEN list_length = 0 THEN 'no_results'
        WHEN regexp_full_match(page_size, '[0-9]{1,9}')
            AND try_cast(page_size AS INT) <= list_length THEN 'page_full'
        ELSE 'unexplained' END AS cause,
    count(*) AS misses, min(local_ts) AS first_missed, max(local_ts) AS last_missed
FROM miss ASOF JOIN state ON miss.shop_no = state.shop_no AND log_date >= changed_at
GROUP BY ALL
