SELECT district_nm, requests FROM trend_district WHERE log_dt = '2024-01-20'
