SELECT *, round(1000 * elderly / nullif(known_age, 0)) / 10 AS aging_pct
FROM (
    SELECT area_code, year, (sum(persons) FILTER (class_code = '3'))::BIGINT AS elderly,
        (sum(persons) FILTER (class_code IN ('1', '2', '3')))::BIGINT AS known_age
    FROM person_facts WHERE family = 'age3class' AND sex_code = '0' GROUP BY ALL
)
