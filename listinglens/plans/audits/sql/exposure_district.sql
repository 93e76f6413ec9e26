SELECT * EXCLUDE (request) FROM (
    SELECT shop_no, shop_nm, if(count(rank) > 0, 'O', 'X') AS shown,
        coalesce(max(rank), -99) AS rank, category_cd, category_nm, province_nm, district_nm,
        neighborhood_cd, neighborhood_nm, local_ts, page, max(detail) AS detail, request
    FROM listing_pair
    WHERE log_dt BETWEEN '2024-01-01' AND '2024-01-28' AND log_hour BETWEEN 0 AND 23
        AND local_ts BETWEEN '2024-01-01 00:00:00' AND '2024-01-28 23:59:59'
    GROUP BY ALL
)
