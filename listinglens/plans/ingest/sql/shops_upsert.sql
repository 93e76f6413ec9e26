WITH deciding AS (
    SELECT * FROM shop_updates
    QUALIFY row_number() OVER (PARTITION BY shop_no ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT * EXCLUDE (update_id, changed_at, change_kind),
    update_id AS last_update_id, changed_at AS last_changed_at
FROM deciding WHERE change_kind <> 'D'
UNION ALL BY NAME
SELECT * FROM shops ANTI JOIN deciding USING (shop_no)
