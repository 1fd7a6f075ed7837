-- uses: completed_editions
SELECT area_code, area_name, area_level, sex_code, sex, class_code AS industry_code,
    class_label AS industry, year, amount AS workers, is_current
FROM completed_editions
WHERE family = 'industry' AND tier = 'long'
