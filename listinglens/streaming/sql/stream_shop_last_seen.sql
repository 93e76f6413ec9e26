SELECT shop_no, count(*) AS appearances, min(local_ts) AS first_seen, max(local_ts) AS last_seen,
    first(rank ORDER BY local_ts DESC, rank DESC) AS last_rank,
    first(neighborhood_cd ORDER BY local_ts DESC, rank DESC, neighborhood_cd NULLS LAST)
        AS last_neighborhood_cd
FROM appearance WHERE log_date IS NOT NULL GROUP BY ALL
