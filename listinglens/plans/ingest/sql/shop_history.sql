WITH change AS (
    SELECT * EXCLUDE (update_id) FROM shop_updates
    QUALIFY row_number() OVER (PARTITION BY shop_no, changed_at ORDER BY update_id DESC) = 1
    UNION ALL BY NAME
    SELECT *, 'I' AS change_kind FROM shops
),
effective AS (
    SELECT *, CASE WHEN change_kind <> 'D' THEN
        [shop_nm, shop_owner_no, rgn1_cd, rgn2_cd, rgn3_cd, ct_cd, use_yn, block_yn] END AS state
    FROM change
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY shop_no ORDER BY changed_at NULLS FIRST)
)
SELECT shop_no, (count(state) OVER in_order)::INT AS version, changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to,
    shop_nm, shop_owner_no, rgn1_cd, rgn2_cd, rgn3_cd, ct_cd, use_yn, block_yn
FROM effective
WINDOW in_order AS (PARTITION BY shop_no ORDER BY changed_at NULLS FIRST)
QUALIFY state IS NOT NULL
