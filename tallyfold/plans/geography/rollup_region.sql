SELECT family, r.code AS area_code, r.label AS area_name, 0::TINYINT AS area_level, class_code,
    year, sum(households)::BIGINT AS households,
    sum(household_members)::BIGINT AS household_members, true AS is_current
FROM household_facts f
JOIN code_labels p ON p.scheme = 'prefecture' AND p.code = left(f.area_code, 2) || '000'
JOIN code_labels r ON r.scheme = 'region' AND r.code = p.parent_code
WHERE f.area_code NOT LIKE '%000'
GROUP BY ALL
