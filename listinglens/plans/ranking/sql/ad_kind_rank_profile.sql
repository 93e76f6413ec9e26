SELECT overall_rank, ad_kind, count(*) AS appearances, count(DISTINCT shop_no) AS distinct_shops,
    count(*) / sum(count(*)) OVER (PARTITION BY overall_rank) AS rank_share,
    avg(score) AS mean_score
FROM (SELECT *, page_offset + rank AS overall_rank FROM appearance)
WHERE logtype = 'MarketListingLog' AND page_offset IS NOT NULL
GROUP BY overall_rank, ad_kind
