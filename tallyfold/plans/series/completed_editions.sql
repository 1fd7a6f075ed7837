-- Every edition with the nation and the unknown class added where its table prints none.
-- uses: conformed_cells
WITH printed AS (
    SELECT c.* EXCLUDE (origin), family, tier, data_status, derive_unknown
    FROM conformed_cells c JOIN source_tables USING (table_id)
    WHERE (origin = 'pages') = (family = 'population')
), with_nation AS (
    SELECT * FROM printed
    UNION ALL BY NAME
    SELECT * EXCLUDE (members) REPLACE (
        '00000' AS area_code, '全国' AS area_name, 1::TINYINT AS area_level, true AS is_current,
        coalesce(sum(amount), 0)::BIGINT AS amount)
    FROM printed p
    WHERE family IN ('population', 'age3class') AND tier = 'municipal' AND p.area_level = 2
        AND table_id NOT IN (SELECT table_id FROM printed WHERE area_code = '00000')
    GROUP BY ALL
), parts AS (
    SELECT table_id, area_code, sex_code, year, sum(amount) AS amounts, sum(members) AS all_members
    FROM with_nation
    WHERE CASE family
        WHEN 'age3class' THEN class_code IN ('1', '2', '3')
        WHEN 'age5year' THEN class_code <> '100'
        WHEN 'family_type' THEN class_code IN ('110', '280', '290')
        WHEN 'labor_force' THEN class_code IN ('110', '140')
    END
    GROUP BY ALL
), with_unknown AS (
    SELECT * FROM with_nation
    UNION ALL
    SELECT t.* REPLACE (
        CASE family WHEN 'age3class' THEN '9' ELSE '999' END AS class_code,
        (amount - coalesce(amounts, 0))::BIGINT AS amount,
        (members - coalesce(all_members, 0))::BIGINT AS members)
    FROM with_nation t LEFT JOIN parts USING (table_id, area_code, sex_code, year)
    WHERE CASE family
        WHEN 'age3class' THEN t.class_code = '0'
        WHEN 'age5year' THEN t.class_code = '100' AND tier = 'long'
        WHEN 'family_type' THEN t.class_code = '100' AND (tier = 'long' OR derive_unknown)
        WHEN 'labor_force' THEN t.class_code = '100' AND (tier = 'long' OR derive_unknown)
    END
)
SELECT e.*, s.label AS sex, n.label AS nationality, c.label AS class_label, c.level AS class_level
FROM with_unknown e
LEFT JOIN code_labels s ON s.scheme = 'sex' AND s.code = sex_code
LEFT JOIN code_labels n ON n.scheme = 'nationality' AND n.code = nationality_code
LEFT JOIN code_labels c ON c.code = class_code AND c.scheme =
    CASE WHEN (family, tier) = ('age5year', 'long') THEN 'age5year_long' ELSE family END
