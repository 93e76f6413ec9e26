SELECT day,
    string_agg(title, chr(10) ORDER BY title DESC) AS rps_titles,
    string_agg(coalesce(format('{:,}', s.peak), 'n/a'), chr(10) ORDER BY title DESC) AS rps_values,
    string_agg(title, chr(10) ORDER BY title DESC) AS rpm_titles,
    string_agg(coalesce(format('{:,}', m.peak), 'n/a'), chr(10) ORDER BY title DESC) AS rpm_values
FROM peak_rps_utc_day s JOIN peak_rpm_utc_day m USING (day, title)
GROUP BY day
