SELECT start_day, start_hour, start_utc, end_day, end_hour, end_utc, count(*) AS tickets
FROM ticket_form_check GROUP BY ALL
