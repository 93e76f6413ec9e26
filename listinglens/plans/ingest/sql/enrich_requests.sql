SELECT log_dt, local_ts, logtype, neighborhood_cd, neighborhood_nm, district_cd, district_nm,
    province_cd, province_nm, category_cd, category_nm, franchise_no, page_offset
FROM production
LEFT JOIN strict_chain USING (neighborhood_cd)
LEFT JOIN used_category USING (category_cd)
