-- uses: labelled_figures
SELECT family, area_code, year, class_code, label, amount AS workers,
    (row_number() OVER (
        PARTITION BY family, area_code, year ORDER BY amount DESC NULLS LAST, class_code))::INT
        AS class_rank
FROM labelled_figures
WHERE family IN ('industry', 'occupation_major12', 'occupation_major10')
    AND sex_code = '0' AND class_code <> '100'
