SELECT * FROM active_shop
WHERE shop_owner_no IS NOT NULL AND regexp_matches(shop_no, '[1-4]')
    AND regexp_matches(shop_nm, 'Kitchen|House|식당')
