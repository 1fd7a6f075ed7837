WITH figures AS (
    SELECT family, area_code, min(area_name) AS area_name, min(area_level) AS area_level,
        class_code, year, sum(households)::BIGINT AS households,
        sum(household_members)::BIGINT AS household_members, count(*) AS n_rows
    FROM household_facts WHERE area_code NOT LIKE '%000' GROUP BY ALL
)
SELECT family, area_code, area_name, area_level, class_code, year, households, household_members,
    n_rows IS NOT NULL AS observed
FROM (SELECT DISTINCT family, area_code FROM figures)
JOIN (SELECT DISTINCT family, year FROM figures) USING (family)
JOIN (SELECT DISTINCT family, class_code FROM figures) USING (family)
LEFT JOIN figures USING (family, area_code, year, class_code)
