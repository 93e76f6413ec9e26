SELECT shop_no, shop_nm, rgn2_cd AS district_cd, category_cd, category_nm
FROM active_shop JOIN active_category ON category_cd = ct_cd
