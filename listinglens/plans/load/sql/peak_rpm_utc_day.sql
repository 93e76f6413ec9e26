WITH taken AS (
    SELECT day, service, date_trunc('minute', log_date) AS bucket,
        logtype LIKE '_%ListingLog' AS is_listing
    FROM log_day JOIN production ON log_date::DATE = day AND log_dt IN (day, day + 1)
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY bucket) AS overall,
        count(*) OVER (PARTITION BY bucket, service) AS of_service,
        count(*) OVER (PARTITION BY bucket, service, is_listing) AS of_family
    FROM taken
),
titled AS (
    SELECT day,
        unnest(['Total', service, service || if(is_listing, ' Listing', ' Search')]) AS title,
        unnest([overall, of_service, of_family]) AS n
    FROM counted
    UNION ALL SELECT day, 'Total', NULL FROM log_day
)
SELECT day, title, max(n) AS peak FROM titled GROUP BY ALL
