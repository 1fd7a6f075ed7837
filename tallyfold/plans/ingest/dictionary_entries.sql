-- The last entry for each code of each dictionary.
-- uses: download_axes
SELECT table_id, batch_id, axis_id, entry ->> '@code' AS code,
    coalesce(entry ->> '@name', '') AS name,
    coalesce(entry ->> '@level', '') AS level,
    entry ->> '@parentCode' AS parent_code
FROM (
    SELECT table_id, batch_id, axis_id,
        unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM download_axes
)
QUALIFY place = max(place) OVER (PARTITION BY table_id, batch_id, axis_id, code)
