-- uses: folded_editions
SELECT area_code, area_name, area_level, sex_code, sex, class_code AS occupation_code,
    class_label AS occupation, year, amount AS workers, is_current
FROM folded_editions
WHERE family = 'occupation_major12'
