-- The municipalities that some confirmed census lists.
SELECT area_code, max(year) AS last_seen
FROM person_facts
WHERE family = 'population' AND year <= 2020 AND area_code NOT LIKE '%000'
GROUP BY ALL
