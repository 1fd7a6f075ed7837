-- uses: successor_closure
WITH placed AS (
    SELECT family, area_code, area_name, batch_id, sex_code, nationality_code, class_code, year,
        persons, coalesce(base_code, area_code) AS base_code
    FROM person_facts LEFT JOIN successor_closure ON code = area_code AND base_year = 2020
    WHERE area_code NOT LIKE '%000'
), names AS (
    SELECT family, area_code AS base_code, min(area_name) AS base_name
    FROM placed WHERE year = 2020 GROUP BY ALL
)
SELECT placed.*, base_name FROM placed LEFT JOIN names USING (family, base_code)
