SELECT title, max(peak) AS peak FROM peak_rpm WHERE peak IS NOT NULL GROUP BY title
