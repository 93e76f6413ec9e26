-- Log rows with an id, their local time, and the fields of their body, parsed and scanned.
all_requests AS MATERIALIZED (
    SELECT * EXCLUDE (body),
        row_number() OVER () AS row_id,
        log_date + INTERVAL 9 HOUR AS local_ts,
        coalesce(len(resultshops), 0) AS list_length,
        body ->> '$.subRegionId4User' AS neighborhood_cd,
        body ->> '$.categoryId' AS category_cd,
        body ->> '$.franchiseNumber' AS franchise_no,
        body ->> '$.page' AS page,
        CASE WHEN regexp_full_match(body ->> '$.page.from', '[0-9]{1,9}')
            THEN (body ->> '$.page.from')::INT END AS page_offset,
        nullif(regexp_extract(request, 'subRegionId4User(\W+[0-9]+)', 1), '')[3:]
            AS scanned_neighborhood,
        nullif(regexp_extract(request, 'categoryId(\W+[0-9]+)', 1), '')[3:] AS scanned_category,
        CASE servicetype WHEN 'MARKET' THEN 'Market' WHEN 'COURIER' THEN 'Courier' ELSE '' END
            AS service,
        CASE WHEN logtype LIKE '_%ListingLog' THEN 'Listing'
            WHEN logtype LIKE '_%SearchLog' THEN 'Search'
            WHEN logtype LIKE '_%CurationLog' THEN 'Curation'
            ELSE logtype END AS family
    FROM (SELECT *, CASE WHEN json_valid(request) THEN request END AS body FROM request_log)
),
production AS (SELECT * FROM all_requests WHERE env = 'RELEASE'),

-- One row per list element. doc is its text if that is valid JSON.
all_elements AS NOT MATERIALIZED (
    SELECT *,
        doc ->> '$.shopNumber' AS shop_no,
        doc ->> '$.shopAd.adKind' AS ad_kind,
        CASE WHEN isfinite(try_cast(doc ->> '$.shopScore' AS DOUBLE))
            THEN try_cast(doc ->> '$.shopScore' AS DOUBLE) END AS score
    FROM (
        SELECT *, CASE WHEN json_valid(element) THEN element END AS doc
        FROM (
            SELECT * EXCLUDE (resultshops),
                unnest(resultshops) AS element, generate_subscripts(resultshops, 1) AS rank
            FROM all_requests
        )
    )
),
appearance AS (SELECT * FROM all_elements WHERE env = 'RELEASE' AND shop_no IS NOT NULL),

-- One row per request and shop in its list, with the shop's last rank and greatest element.
hit AS (
    SELECT row_id, shop_no, max(rank) AS rank, max(element) AS detail, count(*) AS times
    FROM all_elements WHERE shop_no IS NOT NULL GROUP BY ALL
),

-- The region chains. The *_rows terms keep the repeats that repeated code rows cause.
active_code AS (SELECT * FROM codes WHERE use_yn = 'Y'),
province_rows AS (
    SELECT n.det_cd AS neighborhood_cd, n.cd_nm AS neighborhood_nm,
        p.det_cd AS province_cd, p.cd_nm AS province_nm
    FROM active_code n JOIN active_code p ON p.det_cd = n.ref_1
    WHERE n.main_cd = 'B0008' AND p.main_cd = 'B0006' AND p.ref_9 = 'Y'
),
district_rows AS (
    SELECT n.det_cd AS neighborhood_cd, n.cd_nm AS neighborhood_nm,
        d.det_cd AS district_cd, d.cd_nm AS district_nm
    FROM active_code n JOIN active_code d ON d.det_cd = n.ref_2
    WHERE n.main_cd = 'B0008' AND d.main_cd = 'B0007' AND d.det_cd <> '99999'
),
chain_rows AS (
    SELECT n.det_cd AS neighborhood_cd, n.cd_nm AS neighborhood_nm,
        d.det_cd AS district_cd, d.cd_nm AS district_nm,
        p.det_cd AS province_cd, p.cd_nm AS province_nm,
        p.ref_9 = 'Y' AND d.ref_1 = p.det_cd AS is_strict
    FROM active_code n
    JOIN active_code d ON d.main_cd = 'B0007' AND d.det_cd = n.ref_2
    JOIN active_code p ON p.main_cd = 'B0006' AND p.det_cd = n.ref_1
    WHERE n.main_cd = 'B0008'
),
loose_chain AS (SELECT DISTINCT * EXCLUDE (is_strict) FROM chain_rows),
strict_chain AS (SELECT DISTINCT * EXCLUDE (is_strict) FROM chain_rows WHERE is_strict),

category_rows AS (
    SELECT det_cd AS category_cd, cd_nm AS category_nm, use_yn
    FROM codes WHERE main_cd = 'B0013' AND (use_yn = 'Y' OR ref_13 = 'Y')
),
used_category AS (SELECT DISTINCT category_cd, category_nm FROM category_rows),
active_category AS (SELECT DISTINCT category_cd, category_nm FROM category_rows WHERE use_yn = 'Y'),

active_shop AS (SELECT * FROM shops WHERE use_yn = 'Y' AND block_yn = 'N'),

-- Every request with every shop that is eligible for it. rank is null where it was not shown.
eligible_pair AS NOT MATERIALIZED (
    SELECT r.*, c.* EXCLUDE (neighborhood_cd), k.category_nm,
        s.shop_no, s.shop_nm, s.shop_owner_no, h.rank, h.detail, coalesce(h.times, 0) AS times
    FROM all_requests r
    JOIN strict_chain c USING (neighborhood_cd)
    JOIN active_category k USING (category_cd)
    JOIN active_shop s ON s.rgn2_cd = c.district_cd AND s.ct_cd = r.category_cd
    LEFT JOIN hit h ON h.row_id = r.row_id AND h.shop_no = s.shop_no
),
listing_pair AS NOT MATERIALIZED (
    SELECT * FROM eligible_pair
    WHERE env = 'RELEASE' AND logtype = 'MarketListingLog' AND list_length > 0
),

-- Every answered franchise listing with every shop of the franchise owner.
owner_pair AS (
    SELECT r.*, c.* EXCLUDE (neighborhood_cd), s.shop_no, s.shop_nm, s.ct_cd,
        h.rank, h.detail, coalesce(h.times, 0) AS times
    FROM production r
    JOIN loose_chain c USING (neighborhood_cd)
    JOIN active_shop s ON s.shop_owner_no = '7001'
    LEFT JOIN hit h ON h.row_id = r.row_id AND h.shop_no = s.shop_no
    WHERE logtype = 'MarketFranchiseListingLog' AND list_length > 0
),

-- Each distinct answered listing of the older log, with the shops of its neighborhood and category.
legacy_pairs AS (
    SELECT DISTINCT s.shop_nm, s.shop_no, p.*, k.*, log_dt, logtype, resultshops AS results,
        log_date + INTERVAL 9 HOUR AS local_ts,
        nullif(regexp_extract(request, 'page(\W+\{.+\})', 1), '')[3:] AS page
    FROM legacy_log
    JOIN province_rows p
        ON p.neighborhood_cd = regexp_extract(request, 'subRegionId4User(\W+[0-9]+)', 1)[3:]
    JOIN active_category k
        ON k.category_cd = regexp_extract(request, 'categoryId(\W+[0-9]+)', 1)[3:]
    JOIN active_shop s
        ON s.rgn3_cd = p.neighborhood_cd AND s.rgn1_cd = p.province_cd AND s.ct_cd = k.category_cd
    WHERE env = 'RELEASE' AND len(resultshops) > 0 AND log_date IS NOT NULL
        AND logtype IN ('MarketListingLog', 'MarketFranchiseListingLog', 'CourierListingLog')
        AND s.shop_owner_no || s.shop_nm || neighborhood_nm || category_nm IS NOT NULL
),

-- The shop number at each position of each request's list.
id_list AS (SELECT row_id, list(shop_no ORDER BY rank) AS shop_ids FROM all_elements GROUP BY ALL),

-- Tickets with their local start and end, null where the text is not a valid time.
form AS (
    SELECT * EXCLUDE (shape),
        CASE WHEN regexp_full_match(trim(start_text, ' '), shape)
            THEN try_cast(trim(start_text, ' ') AS TIMESTAMP) END AS start_ts,
        CASE WHEN regexp_full_match(trim(end_text, ' '), shape)
            THEN try_cast(trim(end_text, ' ') AS TIMESTAMP) END AS end_ts
    FROM (
        SELECT *, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?' AS shape
        FROM audit_tickets
    )
),

log_day AS (SELECT DISTINCT log_dt AS day FROM request_log)
