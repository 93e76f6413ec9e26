SELECT logtype, count(*) AS requests, if(logtype LIKE '_%ListingLog', 'Listing', 'Search') AS family
FROM request_log GROUP BY logtype
