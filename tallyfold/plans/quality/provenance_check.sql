WITH statuses AS (
    SELECT family, data_status, true AS is_table FROM source_tables
    UNION ALL
    SELECT family, data_status, false FROM person_facts
), mixed AS (
    SELECT DISTINCT family, area_code, sex_code, nationality_code, class_code, year
    FROM person_facts a
    JOIN person_facts b USING (family, area_code, sex_code, nationality_code, class_code, year)
    WHERE a.data_status = 'confirmed' AND b.data_status = 'preliminary' AND a.batch_id <> b.batch_id
), counts AS (
    SELECT family,
        count(*) FILTER (is_table) AS n_tables, count(*) FILTER (is_table AND bad) AS bad_tables,
        count(*) FILTER (NOT is_table) AS n_rows, count(*) FILTER (NOT is_table AND bad) AS bad_rows,
        (SELECT count(*) FROM mixed WHERE mixed.family = judged.family) AS mixed_cells
    FROM (
        SELECT *, (data_status IN ('confirmed', 'preliminary')) IS NOT TRUE AS bad FROM statuses
    ) AS judged
    GROUP BY family
)
SELECT *, bad_tables + bad_rows + mixed_cells = 0 AS ok FROM counts
