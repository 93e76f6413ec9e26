SELECT neighborhood_cd, category_cd, franchise_no, count(*) AS requests
FROM all_requests GROUP BY ALL
