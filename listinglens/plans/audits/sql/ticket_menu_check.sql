WITH menu(audit, logtypes, usual_list) AS (
    VALUES
        ('exposure_district', ['MarketListingLog', 'CourierListingLog'], 'N'),
        ('missed_district',
            ['MarketListingLog', 'MarketFranchiseListingLog', 'CourierListingLog'], 'Y'),
        ('exposure_detail',
            ['MarketListingLog', 'MarketFranchiseListingLog', 'CourierListingLog'], 'N'),
        ('exposure_any_region', ['MarketFranchiseListingLog', 'CourierListingLog'], 'N'),
        ('missed_any_region', ['MarketFranchiseListingLog', 'CourierListingLog'], 'N')
),
chosen AS (
    SELECT ticket_id, audit, logtypes,
        coalesce(nullif(env, ''), 'RELEASE') AS env,
        coalesce(nullif(logtype, ''), logtypes[1]) AS logtype,
        coalesce(nullif(full_list, ''), usual_list) AS full_list
    FROM audit_tickets, menu
)
SELECT * EXCLUDE (logtypes),
    CASE WHEN env NOT IN ('RELEASE', 'TEST') THEN 'bad_env'
        WHEN NOT list_contains(logtypes, logtype) THEN 'bad_logtype'
        WHEN full_list NOT IN ('N', 'Y') THEN 'bad_full_list'
        ELSE 'ok' END AS status
FROM chosen
