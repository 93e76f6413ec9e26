WITH code AS (SELECT DISTINCT * FROM codes),
found AS (
    SELECT shop_no, unnest([
        if(s.use_yn IN ('Y', 'N') AND block_yn IN ('Y', 'N'), NULL, 'bad_flag'),
        if(shop_owner_no IS NULL, 'no_owner', NULL),
        if(shop_nm IS NULL, 'no_name', NULL),
        if(k.det_cd IS NULL, 'unknown_category', if(k.use_yn = 'Y', NULL, 'inactive_category')),
        if(n.det_cd IS NULL, 'unknown_neighborhood',
            if(n.use_yn = 'Y', NULL, 'inactive_neighborhood')),
        if(n.det_cd IS NULL OR rgn2_cd = n.ref_2, NULL, 'district_mismatch'),
        if(n.det_cd IS NULL OR rgn1_cd = n.ref_1, NULL, 'province_mismatch')
    ]) AS problem
    FROM shops s
    LEFT JOIN code k ON k.main_cd = 'B0013' AND k.det_cd = ct_cd
    LEFT JOIN code n ON n.main_cd = 'B0008' AND n.det_cd = rgn3_cd
)
SELECT * FROM found WHERE problem IS NOT NULL
