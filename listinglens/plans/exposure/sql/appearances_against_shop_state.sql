WITH in_force AS (
    SELECT a.shop_no, local_ts, change_kind, update_id IS NULL AND s.shop_no IS NULL AS is_unknown,
        if(update_id IS NULL, s.use_yn, u.use_yn) AS in_use,
        if(update_id IS NULL, s.block_yn, u.block_yn) AS is_blocked
    FROM appearance a
    LEFT JOIN shops s ON s.shop_no = a.shop_no
    LEFT JOIN shop_updates u ON u.shop_no = a.shop_no AND changed_at <= log_date
    WHERE log_date IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY row_id, rank ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT shop_no,
    CASE WHEN is_unknown THEN 'unknown' WHEN change_kind = 'D' THEN 'deleted'
        WHEN in_use IS DISTINCT FROM 'Y' THEN 'not_in_use'
        WHEN is_blocked IS DISTINCT FROM 'N' THEN 'blocked' END AS problem,
    count(*) AS appearances, min(local_ts) AS first_seen, max(local_ts) AS last_seen
FROM in_force WHERE problem IS NOT NULL GROUP BY ALL
