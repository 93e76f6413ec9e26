SELECT shop_no, ad_kind, doc ->> 'shopAdsInService' AS ads_in_service,
    doc ->> 'temporaryCloseDate' AS temporary_close_date, doc ->> 'closeDate' AS close_date,
    count(*) AS elements
FROM all_elements GROUP BY ALL
