-- uses: folded_editions
SELECT area_code, area_name, area_level, sex_code, sex, class_code AS labor_status_code,
    class_label AS labor_status, year, amount AS population, is_current
FROM folded_editions
WHERE family = 'labor_force'
