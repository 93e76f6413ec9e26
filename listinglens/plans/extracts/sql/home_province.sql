SELECT * FROM regions_province WHERE province_nm = 'Avrelia' OR province_cd = ''
