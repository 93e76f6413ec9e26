WITH timed AS (
    SELECT *, local_ts::DATE AS day, date_trunc('minute', local_ts) AS peak_minute,
        count(*) OVER (PARTITION BY peak_minute) AS peak
    FROM production WHERE log_date IS NOT NULL
),
busiest AS (
    SELECT * FROM timed QUALIFY rank() OVER (PARTITION BY day ORDER BY peak DESC, peak_minute) = 1
)
SELECT day, peak_minute,
    (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, neighborhood_cd, logtype))::INT
        AS place,
    neighborhood_cd, logtype, count(*) AS requests, count(*) / peak AS peak_share
FROM busiest GROUP BY day, peak_minute, peak, neighborhood_cd, logtype
QUALIFY place <= 5
