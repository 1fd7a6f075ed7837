-- uses: labelled_figures
WITH children AS (
    SELECT family, area_code, sex_code, nationality_code, parent_code AS class_code, year,
        sum(amount) AS parts
    FROM labelled_figures GROUP BY ALL
)
SELECT family, area_code, sex_code, nationality_code, class_code, year,
    coalesce(amount, 0) AS total, coalesce(parts, 0)::BIGINT AS children,
    (coalesce(amount, 0) - coalesce(parts, 0))::BIGINT AS diff
FROM labelled_figures f
SEMI JOIN code_labels l ON l.scheme = f.scheme AND l.parent_code = f.class_code
LEFT JOIN children USING (family, area_code, sex_code, nationality_code, class_code, year)
WHERE diff <> 0
