WITH usable AS (
    SELECT * REPLACE (
        coalesce(nullif(env, ''), 'RELEASE') AS env,
        coalesce(nullif(logtype, ''), 'MarketListingLog') AS logtype
    )
    FROM form WHERE start_ts <= end_ts AND concat(owner_no, shop_no) <> ''
),
named AS (
    SELECT f.* EXCLUDE (shop_no), s.shop_no,
        CASE WHEN owner_no <> '' AND shop_owner_no IS DISTINCT FROM trim(owner_no, ' ') THEN 1
            WHEN use_yn IS DISTINCT FROM 'Y' THEN 2
            WHEN block_yn IS DISTINCT FROM 'N' THEN 3
            WHEN k.category_cd IS NULL THEN 4
            WHEN f.category_cd <> '' AND k.category_cd <> trim(f.category_cd, ' ') THEN 5
            WHEN f.category_nm <> '' AND k.category_nm IS DISTINCT FROM trim(f.category_nm, ' ')
                THEN 5
            ELSE 6 END AS stage
    FROM usable f
    JOIN shops s ON if(f.shop_no <> '', s.shop_no = trim(f.shop_no, ' '),
        shop_owner_no = trim(owner_no, ' '))
    LEFT JOIN active_category k ON k.category_cd = ct_cd
),
reached AS (
    SELECT ticket_id, max(stage) AS stage, count(*) FILTER (stage = 6) AS passed
    FROM named GROUP BY ALL
),
unfiltered AS (
    SELECT ticket_id,
        count(DISTINCT (shop_no, local_ts, request, if(full_list = 'Y', resultshops, NULL)))
            AS total
    FROM named JOIN eligible_pair USING (shop_no, env, logtype)
    WHERE stage = 6 AND local_ts BETWEEN start_ts AND end_ts
        AND log_dt BETWEEN start_ts::DATE AND end_ts::DATE
    GROUP BY ALL
),
answered AS (
    SELECT ticket_id, count(*) AS audited, count(*) FILTER (shown = 'O') AS hits
    FROM ticket_audit_batch GROUP BY ALL
)
SELECT ticket_id, coalesce(passed, 0) AS shops, coalesce(total, 0) AS segment_requests,
    coalesce(audited, 0) AS audited_requests, coalesce(hits, 0) AS shown_requests,
    CASE WHEN hits = audited THEN 'always_shown'
        WHEN hits > 0 THEN 'partly_shown'
        WHEN audited > 0 THEN 'never_shown'
        WHEN total > 0 THEN 'no_demand_in_neighborhood'
        WHEN stage = 6 AND concat(env) IN ('', 'RELEASE', 'TEST') AND concat(logtype) IN (
            '', 'MarketListingLog', 'MarketRankListingLog', 'MarketFranchiseListingLog',
            'MarketSearchLog', 'MarketCurationLog', 'CourierListingLog', 'CourierSearchLog',
            'CourierInquiryLog'
        ) THEN 'no_demand'
        WHEN stage > 0 THEN ['other_owner', 'not_in_use', 'blocked', 'inactive_category',
            'other_category', 'unknown_env_or_logtype'][stage]
        WHEN start_ts IS NULL OR end_ts IS NULL THEN 'bad_time'
        WHEN start_ts > end_ts THEN 'reversed'
        WHEN shop_no <> '' THEN 'unknown_shop'
        WHEN owner_no <> '' THEN 'unknown_owner'
        ELSE 'no_shop' END AS diagnosis
FROM form
LEFT JOIN reached USING (ticket_id)
LEFT JOIN unfiltered USING (ticket_id)
LEFT JOIN answered USING (ticket_id)
