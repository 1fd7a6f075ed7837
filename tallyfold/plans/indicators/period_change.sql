-- uses: placed_facts
WITH counts AS (
    SELECT base_code AS area_code, year, sum(amount)::BIGINT AS n
    FROM placed_facts WHERE family = 'population' AND sex_code = '0' GROUP BY ALL
)
SELECT area_code, a.n AS population_1980, b.n AS population_2020,
    round(1000 * (b.n - a.n) / nullif(a.n, 0)) / 10 + 0 AS change_pct,
    CASE WHEN change_pct >= 0 THEN '増加' WHEN change_pct < 0 THEN '減少' END AS trend
FROM counts a JOIN counts b USING (area_code)
WHERE a.year = 1980 AND b.year = 2020
