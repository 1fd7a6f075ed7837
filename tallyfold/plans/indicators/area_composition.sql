-- uses: labelled_figures
SELECT family, area_code, year, p.class_code, p.amount AS workers,
    round(1000 * p.amount / nullif(t.amount, 0)) / 10 AS share_pct
FROM labelled_figures p
LEFT JOIN (FROM labelled_figures WHERE class_code = '100') t
    USING (family, area_code, sex_code, year)
WHERE family IN ('industry', 'occupation_major12', 'occupation_major10')
    AND sex_code = '0' AND p.class_code <> '100'
