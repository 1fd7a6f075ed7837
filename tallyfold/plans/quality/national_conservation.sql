SELECT *, national - atom_sum AS diff,
    (CASE WHEN year = 1980 THEN 37 ELSE 0 END)::BIGINT AS allowed_diff,
    coalesce(diff = allowed_diff, false) AS ok, ok AND diff <> 0 AS allowed
FROM (
    SELECT family, year,
        (sum(persons) FILTER (area_code = '00000'))::BIGINT AS national,
        (sum(coalesce(persons, 0)) FILTER (area_code NOT LIKE '%000'))::BIGINT AS atom_sum
    FROM person_facts
    WHERE family IN ('population', 'age3class', 'daynight') AND year <= 2020
        AND sex_code = '0' AND nationality_code = '0' AND class_code = '0'
    GROUP BY ALL HAVING bool_or(area_code = '00000')
)
