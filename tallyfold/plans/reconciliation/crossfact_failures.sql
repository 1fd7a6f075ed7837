-- uses: all_comparisons
SELECT rule, area_code, CASE WHEN rule <> 'J3' THEN sex_code END AS sex_code, age3_code, pref_code,
    age_band, class_code, year, hub, other, diff, status
FROM all_comparisons
WHERE NOT ok
