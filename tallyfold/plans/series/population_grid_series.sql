-- uses: population_raw_series, completed_editions
SELECT area_code, area_name, area_level, sex_code, sexes.sex, year, population, is_current,
    'confirmed' AS data_status
FROM (SELECT DISTINCT area_code FROM population_raw_series)
CROSS JOIN (SELECT DISTINCT year FROM population_raw_series)
CROSS JOIN (SELECT DISTINCT sex_code, sex FROM population_raw_series) AS sexes
LEFT JOIN population_raw_series USING (area_code, sex_code, year)
UNION ALL
SELECT area_code, area_name, area_level, sex_code, sex, year, amount, is_current, data_status
FROM completed_editions SEMI JOIN population_raw_series USING (area_code)
WHERE family = 'population' AND data_status = 'preliminary'
