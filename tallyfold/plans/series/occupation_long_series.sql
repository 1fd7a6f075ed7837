-- uses: completed_editions
SELECT family, area_code, area_name, area_level, sex_code, sex, class_code AS occupation_code,
    class_label AS occupation, year, amount AS workers, is_current
FROM completed_editions
WHERE family IN ('occupation_major12', 'occupation_major10') AND tier = 'long'
