SELECT DISTINCT * FROM province_rows
