-- uses: placed_facts
WITH counts AS (
    SELECT area_code, min(area_name) AS area_name, year AS last_year,
        sum(amount)::BIGINT AS last_population, base_code
    FROM placed_facts
    WHERE family = 'population' AND sex_code = '0' AND year <= 2020 AND tier = 'municipal'
    GROUP BY ALL
), lost AS (
    SELECT * FROM counts
    WHERE base_code NOT IN (SELECT area_code FROM counts WHERE last_year = 2020)
    QUALIFY last_year = max(last_year) OVER (PARTITION BY area_code)
)
SELECT *, row_number() OVER (ORDER BY last_population DESC NULLS LAST, area_code) AS priority
FROM lost
