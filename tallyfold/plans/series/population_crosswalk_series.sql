-- uses: completed_editions, edition_leaves, successor_closure
WITH editions AS (
    FROM completed_editions WHERE family = 'population'
), confirmed AS (
    FROM editions SEMI JOIN edition_leaves USING (table_id, area_code)
    WHERE tier = 'municipal' AND data_status = 'confirmed'
), placed AS (
    SELECT counted.*, coalesce(base_code, area_code) AS base_code
    FROM (
        FROM confirmed
        UNION ALL
        FROM editions SEMI JOIN confirmed USING (area_code) WHERE data_status = 'preliminary'
    ) AS counted
    LEFT JOIN successor_closure ON code = area_code AND base_year = 2020
)
SELECT area_code, area_name, area_level, sex_code, sex, year, amount AS population, is_current,
    base_code,
    (SELECT min(area_name) FROM confirmed WHERE year = 2020 AND area_code = base_code) AS base_name,
    data_status
FROM placed
