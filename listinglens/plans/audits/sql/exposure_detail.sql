SELECT rank, shop_no, shop_nm, ct_cd AS shop_category_cd, category_nm AS shop_category_nm,
    a.category_cd AS request_category_cd, local_ts, neighborhood_cd, neighborhood_nm, page, ad_kind,
    doc ->> 'shopAdsInService' AS ads_in_service, doc ->> 'shopScore' AS shop_score,
    doc ->> 'temporaryCloseDate' AS temporary_close_date, doc ->> 'closeDate' AS close_date,
    doc ->> 'useQuickPay' AS use_quick_pay, doc ->> 'blocked' AS blocked,
    doc ->> 'shopOpened' AS shop_opened
FROM appearance a
JOIN chain_rows USING (neighborhood_cd)
JOIN active_shop USING (shop_no)
JOIN category_rows k ON k.category_cd = ct_cd AND k.use_yn = 'Y'
WHERE logtype = 'MarketListingLog' AND is_strict
    AND log_dt BETWEEN '2024-01-01' AND '2024-01-28' AND log_hour BETWEEN 0 AND 23
    AND local_ts BETWEEN '2024-01-01 00:00:00' AND '2024-01-28 23:59:59'
