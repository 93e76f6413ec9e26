SELECT DISTINCT * FROM district_rows
