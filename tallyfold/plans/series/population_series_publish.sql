-- uses: folded_editions, completed_editions
SELECT area_code, area_name, area_level, sex_code, sex, year, amount AS population, is_current,
    'confirmed' AS data_status
FROM folded_editions WHERE family = 'population'
UNION ALL
SELECT area_code, area_name, area_level, sex_code, sex, year, amount, is_current, data_status
FROM completed_editions SEMI JOIN folded_editions USING (family, area_code)
WHERE family = 'population' AND data_status = 'preliminary'
