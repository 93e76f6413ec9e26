SELECT * FROM active_shop WHERE shop_owner_no = '7001'
