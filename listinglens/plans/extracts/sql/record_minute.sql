SELECT max(peak) AS peak FROM peak_rpm WHERE title = 'Total'
