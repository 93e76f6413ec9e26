SELECT province_nm, if(province_nm IS NULL, 0, requests) AS requests
FROM trend_province WHERE log_dt = '2024-01-20'
