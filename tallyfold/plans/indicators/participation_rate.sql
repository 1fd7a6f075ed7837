SELECT area_code, year, max(pct) FILTER (sex_code = '0') AS total_pct,
    max(pct) FILTER (sex_code = '1') AS male_pct, max(pct) FILTER (sex_code = '2') AS female_pct
FROM (
    SELECT area_code, year, sex_code, sum(persons) FILTER (class_code = '110') AS active,
        round(1000 * active / nullif(active + sum(persons) FILTER (class_code = '140'), 0)) / 10
            AS pct
    FROM person_facts WHERE family = 'labor_force' GROUP BY area_code, year, sex_code
)
GROUP BY ALL
