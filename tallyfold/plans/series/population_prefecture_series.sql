-- uses: completed_editions
SELECT area_code, area_name, area_level, sex_code, sex, year, amount AS population, is_current,
    data_status
FROM completed_editions
WHERE family = 'population' AND (tier = 'long' OR data_status = 'preliminary')
    AND area_code NOT IN ('00000', '00100', '00200')
QUALIFY bool_or(tier = 'long') OVER (PARTITION BY area_code)
