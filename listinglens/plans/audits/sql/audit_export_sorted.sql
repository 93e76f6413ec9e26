SELECT row_number() OVER (ORDER BY shop_no, local_ts, page_offset, page, rank) AS line_no,
    shop_no, shop_nm, local_ts, page, rank
FROM appearance JOIN active_shop USING (shop_no)
WHERE logtype = 'MarketListingLog'
