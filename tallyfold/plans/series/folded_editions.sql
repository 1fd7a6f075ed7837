-- The leaf areas of the confirmed municipal editions, added up on the boundaries of 2020.
-- uses: completed_editions, edition_leaves, successor_closure
WITH leaf_rows AS (
    SELECT * FROM completed_editions SEMI JOIN edition_leaves USING (table_id, area_code)
    WHERE tier = 'municipal' AND data_status = 'confirmed'
), sums AS (
    SELECT family, coalesce(base_code, area_code) AS area_code, sex_code, sex, nationality_code,
        nationality, class_code, class_label, class_level, year,
        sum(amount)::BIGINT AS amount, sum(members)::BIGINT AS members
    FROM leaf_rows LEFT JOIN successor_closure ON code = area_code AND base_year = 2020
    GROUP BY ALL
), names AS (
    SELECT family, area_code, min(area_name) AS area_name, min(area_level) AS area_level
    FROM leaf_rows WHERE year = 2020 GROUP BY ALL
)
SELECT *, area_level <> 7 AS is_current FROM sums LEFT JOIN names USING (family, area_code)
