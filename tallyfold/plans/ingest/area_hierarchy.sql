-- uses: dictionary_entries
SELECT table_id, batch_id, code, name,
    coalesce(try_cast(level AS TINYINT), 0)::TINYINT AS level, parent_code
FROM dictionary_entries
WHERE axis_id = 'area' AND code IS NOT NULL
