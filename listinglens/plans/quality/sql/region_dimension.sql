SELECT DISTINCT n.det_cd AS neighborhood_cd, n.cd_nm AS neighborhood_nm, n.ref_2 AS district_cd,
    d.cd_nm AS district_nm, n.ref_1 AS province_cd, p.cd_nm AS province_nm,
    n.det_cd IN (SELECT r.neighborhood_cd FROM province_rows r) AS by_province,
    n.det_cd IN (SELECT r.neighborhood_cd FROM district_rows r) AS by_district,
    n.det_cd IN (SELECT r.neighborhood_cd FROM loose_chain r) AS loose_chain,
    n.det_cd IN (SELECT r.neighborhood_cd FROM strict_chain r) AS strict_chain
FROM codes n
LEFT JOIN codes d ON d.main_cd = 'B0007' AND d.det_cd = n.ref_2
LEFT JOIN codes p ON p.main_cd = 'B0006' AND p.det_cd = n.ref_1
WHERE n.main_cd = 'B0008'
