SELECT scanned_neighborhood AS neighborhood_cd, scanned_category AS category_cd,
    count(*) AS requests
FROM all_requests GROUP BY ALL
