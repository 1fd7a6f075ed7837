-- uses: placed_facts
WITH towns AS (
    SELECT *, family || ' ' || class_code AS item
    FROM placed_facts WHERE tier = 'municipal' AND sex_code = '0'
), earlier AS (
    SELECT base_code, sum(amount) AS before
    FROM towns WHERE family = 'population' AND year = 1980 GROUP BY ALL
)
SELECT base_code AS area_code, (sum(amount) FILTER (family = 'population'))::BIGINT AS population,
    round(1000 * population / nullif(max(before), 0)) / 10 AS population_index,
    round(1000 * sum(amount) FILTER (item = 'age3class 3')
        / nullif(sum(amount) FILTER (item IN ('age3class 1', 'age3class 2', 'age3class 3')), 0))
        / 10 AS aging_pct,
    round(1000 * sum(amount) FILTER (item = 'daynight 1')
        / nullif(sum(amount) FILTER (item = 'daynight 0'), 0)) / 10 AS daynight_ratio,
    round(100 * sum(members) FILTER (item = 'households 110')
        / nullif(sum(amount) FILTER (item = 'households 110'), 0)) / 100 AS avg_members,
    round(1000 * sum(amount) FILTER (item = 'family_type 290')
        / nullif(sum(amount) FILTER (item = 'family_type 100'), 0)) / 10 AS single_pct
FROM towns LEFT JOIN earlier USING (base_code)
WHERE year = 2020
GROUP BY base_code HAVING bool_or(family = 'population')
