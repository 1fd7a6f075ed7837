-- The dictionaries on the first page of each download.
-- uses: current_pages
SELECT table_id, batch_id, axis ->> '@id' AS axis_id, coalesce(axis ->> '@name', '') AS axis_name,
    CASE WHEN json_type(axis, '$.CLASS') = 'OBJECT' THEN [axis -> '$.CLASS']
         ELSE axis -> '$.CLASS[*]'
    END AS entries
FROM (SELECT table_id, batch_id, unnest(axes) AS axis FROM current_pages WHERE is_first)
