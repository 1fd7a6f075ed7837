-- uses: folded_editions
SELECT area_code, area_name, area_level, class_code AS daynight_code, class_label AS daynight, year,
    amount AS population, is_current
FROM folded_editions
WHERE family = 'daynight'
