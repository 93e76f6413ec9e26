SELECT 'trend_type_market' AS report, log_dt, label, requests FROM trend_type_market
UNION ALL SELECT 'trend_type_courier', * FROM trend_type_courier
UNION ALL SELECT 'trend_category', * FROM trend_category
UNION ALL SELECT 'trend_province', log_dt, province_nm, requests FROM trend_province
UNION ALL SELECT 'snapshot_province', DATE '2024-01-20', * FROM snapshot_province
UNION ALL SELECT 'trend_category_in_province', * FROM trend_category_in_province
UNION ALL SELECT 'trend_district', * FROM trend_district
UNION ALL SELECT 'snapshot_district', DATE '2024-01-20', * FROM snapshot_district
