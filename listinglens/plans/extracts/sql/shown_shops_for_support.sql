SELECT shop_no AS "업소번호", shop_nm AS "업소명", local_ts AS "요청시간", page AS "요청페이지",
    rank AS "순위"
FROM shown_shops
