-- uses: source_meta
WITH entries AS (
    SELECT DISTINCT family, tier, series_order, table_id, m.title, m.provider, m.citation
    FROM source_tables JOIN source_meta m USING (table_id)
    UNION ALL
    SELECT family, tier, series_order, table_id,
        coalesce(title, ''), coalesce(provider, ''), coalesce(citation, '')
    FROM source_tables ANTI JOIN source_meta USING (table_id)
), placed AS (
    SELECT *,
        row_number() OVER (ORDER BY series_order, table_id, title, provider, citation) AS place
    FROM entries
)
SELECT family, tier, count(*) AS n_sources,
    string_agg(table_id, ', ' ORDER BY place) AS dataset_ids,
    string_agg(title, ' / ' ORDER BY place) AS titles,
    arg_min(provider, place) AS provider,
    string_agg(citation, ' / ' ORDER BY place) AS citations
FROM placed GROUP BY ALL
