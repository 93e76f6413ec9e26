SELECT shop_no, shop_nm, local_ts, page, rank
FROM appearance JOIN active_shop USING (shop_no) WHERE logtype = 'MarketListingLog'
