SELECT family, code AS area_code, label AS area_name, 2::TINYINT AS area_level, sex_code,
    nationality_code, class_code, year, sum(persons)::BIGINT AS persons, true AS is_current
FROM person_facts f
JOIN code_labels ON scheme = 'prefecture' AND code = left(f.area_code, 2) || '000'
WHERE f.area_code NOT LIKE '%000'
GROUP BY ALL
