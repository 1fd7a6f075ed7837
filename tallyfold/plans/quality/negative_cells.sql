WITH stored AS (
    SELECT family, area_code, batch_id, sex_code, nationality_code, class_code, year,
        'persons' AS measure, persons AS amount
    FROM person_facts
    UNION ALL
    SELECT family, area_code, batch_id, '0', '0', class_code, year,
        unnest(['households', 'household_members']), unnest([households, household_members])
    FROM household_facts
)
SELECT *, (family, area_code, class_code, measure) = ('labor_force', '47000', '999', 'persons')
    AND ((sex_code = '1' AND year = 1955 AND amount = -100)
        OR (sex_code = '2' AND year = 1985 AND amount = -9289)) AS pinned
FROM stored
WHERE amount < 0
