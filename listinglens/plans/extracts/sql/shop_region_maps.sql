SELECT shop_no,
    MAP {'province': rgn1_cd, 'district': rgn2_cd, 'neighborhood': rgn3_cd} AS shop_region
FROM shops
