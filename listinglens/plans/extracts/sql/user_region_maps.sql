WITH entry AS (
    SELECT neighborhood_cd, unnest([1, 2, 3]) AS level,
        unnest([province_nm, district_nm, neighborhood_nm]) AS region_nm,
        unnest([province_cd, district_cd, neighborhood_cd]) AS region_cd
    FROM loose_chain
),
highest AS (
    SELECT neighborhood_cd, region_nm, min(level) AS level, arg_min(region_cd, level) AS region_cd
    FROM entry GROUP BY ALL
)
SELECT neighborhood_cd, map_from_entries(
    coalesce(list((region_nm, region_cd) ORDER BY level) FILTER (region_nm IS NOT NULL), [])
) AS user_region
FROM highest GROUP BY neighborhood_cd
