WITH spans AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, local_ts) - to_minutes(unnest([0, 15, 30, 45]))
            AS span_start,
        district_cd, district_nm
    FROM production JOIN regions_district USING (neighborhood_cd)
    WHERE servicetype = 'COURIER' AND logtype = 'CourierListingLog' AND log_date IS NOT NULL
)
SELECT *, count(*) AS requests FROM spans GROUP BY ALL
