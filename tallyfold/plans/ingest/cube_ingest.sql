-- uses: cube_envelope_check, current_pages
WITH landed AS (
    SELECT table_id, batch_id, count(*) AS pages_landed, count(reason) AS pages_rejected
    FROM cube_envelope_check GROUP BY ALL
), kept AS (
    SELECT table_id, batch_id, count(*) AS n_pages, sum(len(cells)) AS n_cells,
        list(start_position) AS starts, list(coalesce(nullif(next_key, 0), 1)) AS needed
    FROM current_pages GROUP BY ALL
)
SELECT landed.*, coalesce(n_pages, 0) AS pages_current, coalesce(n_cells, 0)::BIGINT AS cells,
    coalesce(list_contains(starts, 1) AND list_has_all(starts, needed), false) AS complete
FROM landed LEFT JOIN kept USING (table_id, batch_id)
