WITH moment AS (
    SELECT shop_no, local_ts, count(rank) > 0 AS is_hit
    FROM listing_pair WHERE page_offset = 0 AND local_ts IS NOT NULL GROUP BY ALL
),
miss AS (
    SELECT *, min(if(is_hit, local_ts, NULL)) OVER (PARTITION BY shop_no ORDER BY local_ts DESC)
        AS back_at
    FROM moment QUALIFY NOT is_hit
)
SELECT shop_no, min(local_ts) AS first_missed, max(local_ts) AS last_missed, count(*) AS misses,
    back_at
FROM miss GROUP BY ALL HAVING count(*) >= 5
