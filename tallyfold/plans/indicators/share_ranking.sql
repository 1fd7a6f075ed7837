-- uses: labelled_figures
SELECT *, rank() OVER (PARTITION BY family, class_code, tier ORDER BY share_pct DESC) AS area_rank
FROM (
    SELECT family, p.class_code, p.tier, area_code,
        round(1000 * p.amount / nullif(t.amount, 0)) / 10 + 0 AS share_pct
    FROM labelled_figures p JOIN labelled_figures t USING (family, area_code, sex_code, year)
    WHERE family IN ('industry', 'occupation_major12', 'family_type') AND sex_code = '0'
        AND year = 2020 AND area_code <> '00000' AND p.class_code <> '100' AND t.class_code = '100'
)
WHERE share_pct IS NOT NULL
