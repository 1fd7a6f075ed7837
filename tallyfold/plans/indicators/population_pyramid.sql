-- uses: labelled_figures
SELECT area_code, year, sex_code, from_age, label AS age_class,
    CASE sex_code WHEN '1' THEN -amount ELSE amount END AS signed_population,
    (row_number() OVER (PARTITION BY area_code, year, sex_code ORDER BY from_age DESC))::INT
        AS band_order
FROM labelled_figures
WHERE family = 'age5year' AND nationality_code = '0' AND sex_code IN ('1', '2')
    AND from_age IS NOT NULL
