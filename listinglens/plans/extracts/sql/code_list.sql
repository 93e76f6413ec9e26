SELECT *, count(*) AS copies FROM codes WHERE main_cd = 'B0008' GROUP BY ALL
