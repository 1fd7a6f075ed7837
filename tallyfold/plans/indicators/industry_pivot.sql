SELECT area_code, year,
    (sum(persons) FILTER (class_code = '170'))::BIGINT AS manufacturing,
    (sum(persons) FILTER (class_code = '290'))::BIGINT AS health_care,
    (sum(persons) FILTER (class_code = '160'))::BIGINT AS construction,
    (sum(persons) FILTER (class_code = '200'))::BIGINT AS communications
FROM person_facts WHERE family = 'industry' AND sex_code = '0' GROUP BY ALL
