-- uses: placed_facts
WITH sums AS (
    SELECT family, base_code AS area_code, sex_code, nationality_code, class_code, year,
        sum(amount)::BIGINT AS persons
    FROM placed_facts
    WHERE tier = 'municipal' AND family NOT IN ('households', 'family_type')
    GROUP BY ALL
), names AS (
    SELECT family, area_code, min(area_name) AS area_name, min(area_level) AS area_level
    FROM person_facts WHERE year = 2020 AND area_code NOT LIKE '%000' GROUP BY ALL
)
SELECT family, area_code, area_name, area_level, sex_code, nationality_code, class_code, year,
    persons, area_level <> 7 AS is_current
FROM sums LEFT JOIN names USING (family, area_code)
