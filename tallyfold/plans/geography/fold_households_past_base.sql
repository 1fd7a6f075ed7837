-- uses: successor_closure
WITH municipal AS (
    SELECT * FROM household_facts WHERE area_code NOT LIKE '%000'
), sums AS (
    SELECT family, coalesce(base_code, area_code) AS area_code, class_code, year,
        sum(households)::BIGINT AS households, sum(household_members)::BIGINT AS household_members
    FROM municipal LEFT JOIN successor_closure ON code = area_code AND base_year = 2010
    GROUP BY ALL
), names AS (
    SELECT family, area_code, min(area_name) AS area_name, min(area_level) AS area_level
    FROM municipal WHERE year = 2010 GROUP BY ALL
)
SELECT family, area_code, area_name, area_level, class_code, level AS class_level, year,
    households, household_members
FROM sums LEFT JOIN names USING (family, area_code)
LEFT JOIN code_labels ON scheme = family AND code = class_code
