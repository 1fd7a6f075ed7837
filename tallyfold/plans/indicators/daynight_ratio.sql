SELECT *, round(1000 * daytime / nullif(residents, 0)) / 10 AS ratio
FROM (
    SELECT area_code, year, (sum(persons) FILTER (class_code = '0'))::BIGINT AS residents,
        (sum(persons) FILTER (class_code = '1'))::BIGINT AS daytime
    FROM person_facts WHERE family = 'daynight' GROUP BY ALL
)
