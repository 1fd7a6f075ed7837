-- uses: current_pages, download_axes, dictionary_entries
WITH cells AS (
    SELECT page_id, generate_subscripts(cells, 1)::INT AS cell_no, table_id, batch_id,
        unnest(cells) AS cell
    FROM current_pages
), coded AS (
    SELECT page_id, cell_no, table_id, batch_id, axis_id, cell ->> ('@' || axis_id) AS code
    FROM cells JOIN download_axes USING (table_id, batch_id)
), resolved AS (
    SELECT page_id, cell_no, axis_id, {'code': code, 'name': name, 'level': level} AS entry
    FROM coded LEFT JOIN dictionary_entries USING (table_id, batch_id, axis_id, code)
), wide AS (
    SELECT page_id, cell_no,
        any_value(entry) FILTER (axis_id = 'tab') AS t,
        any_value(entry) FILTER (axis_id = 'cat01') AS c1,
        any_value(entry) FILTER (axis_id = 'cat02') AS c2,
        any_value(entry) FILTER (axis_id = 'cat03') AS c3,
        any_value(entry) FILTER (axis_id = 'area') AS a,
        any_value(entry) FILTER (axis_id = 'time') AS p
    FROM resolved GROUP BY ALL
)
SELECT page_id, cell_no, table_id, batch_id,
    t.code AS tab_code, t.name AS tab_name, t.level AS tab_level,
    c1.code AS cat01_code, c1.name AS cat01_name, c1.level AS cat01_level,
    c2.code AS cat02_code, c2.name AS cat02_name, c2.level AS cat02_level,
    c3.code AS cat03_code, c3.name AS cat03_name, c3.level AS cat03_level,
    a.code AS area_code, a.name AS area_name, a.level AS area_level,
    p.code AS time_code, p.name AS time_name, p.level AS time_level,
    cell ->> '@unit' AS unit, cell ->> '$."$"' AS value
FROM cells LEFT JOIN wide USING (page_id, cell_no)
