-- uses: completed_editions
SELECT table_id, area_code, area_name, area_level, sex_code, sex, year, amount AS population,
    is_current
FROM completed_editions
WHERE family = 'population' AND tier = 'municipal'
