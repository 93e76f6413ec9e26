WITH asked AS (
    SELECT f.* EXCLUDE (shop_no), s.shop_no
    FROM form f JOIN active_shop s
        ON (coalesce(f.shop_no, '') = '' OR s.shop_no = trim(f.shop_no, ' '))
        AND (coalesce(f.owner_no, '') = '' OR s.shop_owner_no = trim(f.owner_no, ' '))
    WHERE start_ts <= end_ts AND concat(f.owner_no, f.shop_no) <> ''
)
SELECT ticket_id, p.shop_no, local_ts, request, if(count(rank) > 0, 'O', 'X') AS shown,
    coalesce(max(rank), -99) AS rank, CASE WHEN full_list = 'Y' THEN resultshops END AS results
FROM asked f JOIN eligible_pair p
    ON p.shop_no = f.shop_no
    AND p.env = coalesce(nullif(f.env, ''), 'RELEASE')
    AND p.logtype = coalesce(nullif(f.logtype, ''), 'MarketListingLog')
WHERE local_ts BETWEEN start_ts AND end_ts AND log_dt BETWEEN start_ts::DATE AND end_ts::DATE
    AND (coalesce(f.neighborhood_cd, '') = '' OR p.neighborhood_cd = trim(f.neighborhood_cd, ' '))
    AND (coalesce(f.neighborhood_nm, '') = '' OR p.neighborhood_nm = trim(f.neighborhood_nm, ' '))
    AND (coalesce(f.category_cd, '') = '' OR p.category_cd = trim(f.category_cd, ' '))
    AND (coalesce(f.category_nm, '') = '' OR p.category_nm = trim(f.category_nm, ' '))
GROUP BY ALL
