-- uses: folded_editions
SELECT area_code, area_name, area_level, sex_code, sex, class_code AS age_class_code,
    class_label AS age_class, year, amount AS population, is_current
FROM folded_editions
WHERE family = 'age3class'
