-- uses: labelled_figures
SELECT area_code, sex_code, nationality_code, least(from_age, 85) AS age_band, year,
    sum(amount)::BIGINT AS persons
FROM labelled_figures
WHERE family = 'age5year' AND from_age IS NOT NULL
GROUP BY ALL
