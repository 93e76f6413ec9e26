WITH pair AS (
    SELECT DISTINCT * EXCLUDE (log_dt) FROM legacy_pairs
    WHERE log_dt BETWEEN '2023-12-18' AND '2023-12-31'
        AND local_ts BETWEEN '2023-12-18 00:00:00' AND '2023-12-31 23:59:59'
),
ranked AS (
    SELECT *,
        list_max([i FOR i IN generate_series(1, len(results)) IF results[i] = shop_no]) AS place
    FROM pair
)
SELECT shop_nm, shop_no, if(place IS NULL, 'X', 'O') AS shown, coalesce(place, -99) AS rank,
    province_nm, province_cd, neighborhood_nm, neighborhood_cd, local_ts, category_nm, category_cd,
    page, results
FROM ranked
