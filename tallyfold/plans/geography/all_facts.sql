-- Both fact tables in one layout.
SELECT *, CASE WHEN area_code = '00000' THEN 'nation'
               WHEN area_code LIKE '%000' THEN 'prefecture'
               ELSE 'municipal'
          END AS tier
FROM (
    SELECT * RENAME (persons AS amount) FROM person_facts
    UNION ALL BY NAME
    SELECT * RENAME (households AS amount, household_members AS members),
        '0' AS sex_code, '0' AS nationality_code
    FROM household_facts
)
