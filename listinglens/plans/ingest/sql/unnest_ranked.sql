SELECT log_dt, local_ts, logtype, neighborhood_cd, rank, page_offset + rank AS overall_rank,
    shop_no, ad_kind,
    CASE WHEN json_type(doc -> 'shopAdsInService') = 'ARRAY'
        THEN doc ->> '$.shopAdsInService[*]' END AS ads_in_service,
    score,
    CASE doc ->> 'blocked' WHEN 'true' THEN true WHEN 'false' THEN false END AS blocked,
    CASE doc ->> 'shopOpened' WHEN 'true' THEN true WHEN 'false' THEN false END AS shop_opened
FROM all_elements WHERE env = 'RELEASE'
