SELECT page, count(*) AS requests FROM all_requests GROUP BY page, page_offset
