-- uses: current_pages
SELECT table_id, batch_id, start_position, page_id, len(cells) AS cells, next_key
FROM current_pages
