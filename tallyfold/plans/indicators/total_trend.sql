SELECT year, sum(persons)::BIGINT AS population, count(DISTINCT area_code) AS n_prefectures
FROM person_facts
WHERE family = 'population' AND sex_code = '0' AND area_code LIKE '%000' AND area_code <> '00000'
GROUP BY ALL
