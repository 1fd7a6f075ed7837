SELECT *, round(10000 * unemployed / nullif(labor_force, 0)) / 100 AS unemployment_pct
FROM (
    SELECT area_code, year, (sum(persons) FILTER (class_code = '130'))::BIGINT AS unemployed,
        (sum(persons) FILTER (class_code = '110'))::BIGINT AS labor_force
    FROM person_facts WHERE family = 'labor_force' AND sex_code = '0' GROUP BY ALL
)
