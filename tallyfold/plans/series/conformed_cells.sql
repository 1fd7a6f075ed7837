-- The decoded cells (origin 'cells') and those of the landed pages ('pages') in the common codes.
-- uses: cube_to_tidy
WITH cells AS (
    SELECT *, row_number() OVER () AS cell_id FROM (
        SELECT 'cells' AS origin, * FROM cube_cells
        UNION BY NAME
        SELECT 'pages' AS origin, table_id, batch_id, tab_code, cat01_code, cat02_code, cat03_code,
            area_code, area_name, area_level, time_code, unit, value
        FROM cube_to_tidy
    )
    WHERE regexp_full_match(time_code, '[0-9]{4}000000')
), coded AS (
    SELECT *,
        unnest(['tab', 'cat01', 'cat02', 'cat03', 'cat04', 'cat05']) AS axis_id,
        unnest([tab_code, cat01_code, cat02_code, cat03_code, cat04_code, cat05_code])
            AS source_code
    FROM cells
), entries AS (
    SELECT *, count(DISTINCT axis_id) OVER (PARTITION BY table_id) AS n_axes FROM code_maps
), accepted AS (
    SELECT cell_id, origin, table_id,
        CASE WHEN has_area_axis THEN area_code ELSE '00000' END AS area_code,
        CASE WHEN has_area_axis THEN area_name ELSE '全国' END AS area_name,
        CASE WHEN has_area_axis THEN try_cast(area_level AS TINYINT) ELSE 1 END AS area_level,
        left(time_code, 4)::SMALLINT AS year,
        try_cast(regexp_replace(value, '[^0-9-]', '', 'g') AS BIGINT) AS figure,
        coalesce(max(sex_code), '0') AS sex_code,
        coalesce(max(nationality_code), '0') AS nationality_code,
        coalesce(max(class_code), '0') AS class_code,
        bool_or(is_members) AS is_members
    FROM coded
    JOIN entries USING (table_id, axis_id, source_code)
    JOIN source_tables USING (table_id)
    GROUP BY ALL HAVING count(*) = max(n_axes)
)
SELECT origin, table_id, area_code, min(area_name) AS area_name,
    min(area_level)::TINYINT AS area_level, sex_code, nationality_code, class_code, year,
    (sum(figure) FILTER (NOT is_members))::BIGINT AS amount,
    (sum(figure) FILTER (is_members))::BIGINT AS members,
    min(area_level) <> 7 AS is_current
FROM accepted
WHERE area_code IS NOT NULL
GROUP BY ALL HAVING NOT bool_and(is_members)
