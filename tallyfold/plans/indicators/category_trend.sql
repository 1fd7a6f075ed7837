-- uses: labelled_figures
SELECT family, class_code, label, year, sum(amount)::BIGINT AS population
FROM labelled_figures
WHERE tier = 'prefecture' AND sex_code = '0' AND nationality_code = '0' AND (family = 'daynight'
    OR (family = 'age3class' AND class_code NOT IN ('0', '9'))
    OR (family = 'age5year' AND class_code NOT IN ('100', '999')))
GROUP BY ALL
