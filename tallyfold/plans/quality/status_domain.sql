SELECT family, data_status, count(*) AS n_rows, min(year) AS first_year, max(year) AS last_year
FROM person_facts
WHERE coalesce(data_status, '') NOT IN ('confirmed', 'preliminary')
GROUP BY ALL
