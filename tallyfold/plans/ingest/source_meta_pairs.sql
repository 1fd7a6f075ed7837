-- uses: source_meta
UNPIVOT source_meta ON COLUMNS(* EXCLUDE (table_id, batch_id)) INTO NAME key VALUE value
