WITH taken AS (SELECT * FROM production WHERE logtype IS NOT NULL AND page_offset IS NOT NULL)
SELECT logtype, page_offset, count(*) AS requests,
    count(*) FILTER (list_length = 0) AS without_results,
    (SELECT avg((o.page_offset >= t.page_offset)::INT) FROM taken o WHERE o.logtype = t.logtype)
        AS share_this_deep
FROM taken t GROUP BY logtype, page_offset
