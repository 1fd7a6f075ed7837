SELECT family, area_code, area_name, batch_id, sex_code, nationality_code, class_code, year, persons
FROM person_facts
WHERE area_code NOT LIKE '%000' AND year <= 2020
QUALIFY count(DISTINCT year) OVER (PARTITION BY family, area_code)
    = count(DISTINCT year) OVER (PARTITION BY family)
