-- The latest valid fetch of each page, with its dictionaries and cells as lists.
-- uses: cube_envelope_check
WITH latest AS (
    SELECT * FROM cube_pages
    WHERE page_id IN (SELECT page_id FROM cube_envelope_check WHERE ok)
    QUALIFY row_number() OVER (
        PARTITION BY table_id, batch_id, start_position ORDER BY landed_at DESC, page_id DESC) = 1
), nodes AS (
    SELECT page_id, table_id, batch_id, start_position,
        body::JSON -> '$.GET_STATS_DATA.STATISTICAL_DATA' AS data,
        data -> '$.CLASS_INF.CLASS_OBJ' AS axis_node,
        data -> '$.DATA_INF.VALUE' AS cell_node
    FROM latest
)
SELECT page_id, table_id, batch_id, start_position,
    start_position = min(start_position) OVER (PARTITION BY table_id, batch_id) AS is_first,
    (data ->> '$.RESULT_INF.NEXT_KEY')::BIGINT AS next_key,
    data -> '$.TABLE_INF' AS table_info,
    CASE WHEN json_type(axis_node) = 'OBJECT' THEN [axis_node] ELSE axis_node -> '$[*]' END AS axes,
    CASE WHEN json_type(cell_node) = 'OBJECT' THEN [cell_node] ELSE cell_node -> '$[*]' END AS cells
FROM nodes
