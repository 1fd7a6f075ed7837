-- uses: placed_facts
WITH rates AS (
    SELECT CASE WHEN tier = 'municipal' THEN base_code END AS area_code, year,
        round(1000 * sum(amount) FILTER (class_code = '3')
            / nullif(sum(amount) FILTER (class_code IN ('1', '2', '3')), 0)) / 10 AS pct
    FROM placed_facts
    WHERE family = 'age3class' AND sex_code = '0' AND year >= 1980 AND tier <> 'nation'
    GROUP BY ALL
)
SELECT t.area_code, year, t.pct AS aging_pct, n.pct AS nation_pct
FROM rates t LEFT JOIN (FROM rates WHERE area_code IS NULL) n USING (year)
WHERE t.area_code IS NOT NULL
