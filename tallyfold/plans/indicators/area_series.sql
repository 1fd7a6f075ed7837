-- uses: placed_facts
SELECT base_code AS area_code, list(year ORDER BY year) AS years,
    list(population ORDER BY year) AS populations
FROM (
    SELECT base_code, year, sum(amount)::BIGINT AS population FROM placed_facts
    WHERE family = 'population' AND sex_code = '0' AND tier = 'municipal' GROUP BY ALL
)
GROUP BY ALL
