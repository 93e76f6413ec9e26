SELECT ticket_id, trim(t.shop_no, ' ') AS shop_no, count(DISTINCT row_id) AS shown_requests,
    min(local_ts) AS first_shown
FROM audit_tickets t LEFT JOIN appearance a ON a.shop_no = trim(t.shop_no, ' ')
    AND log_date >= opened_at AND log_date < opened_at + INTERVAL 24 HOUR
WHERE trim(t.shop_no, ' ') <> ''
GROUP BY ALL
