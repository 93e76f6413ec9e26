SELECT * FROM active_shop
