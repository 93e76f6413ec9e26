SELECT category_cd, category_nm, count(*) AS copies FROM category_rows GROUP BY ALL
