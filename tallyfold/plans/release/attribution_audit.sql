-- uses: conform_editions
SELECT table_id, unnest(['parquet', 'csv']) AS output_format, * EXCLUDE (table_id),
    citation <> '' AS ok
FROM (
    SELECT table_id, count(area_code) AS n_rows, count(DISTINCT area_code) AS n_areas,
        coalesce(sum(amount), 0)::BIGINT AS amount_sum, coalesce(citation, '') AS citation
    FROM source_tables LEFT JOIN conform_editions USING (table_id)
    WHERE family IN ('daynight', 'households')
    GROUP BY ALL
)
