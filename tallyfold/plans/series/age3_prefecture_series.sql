-- uses: completed_editions
SELECT area_code, area_name, area_level, sex_code, sex, class_code AS age_class_code,
    class_label AS age_class, year, amount AS population, is_current
FROM completed_editions
WHERE family = 'age3class' AND tier = 'long' AND area_code <> '00000'
