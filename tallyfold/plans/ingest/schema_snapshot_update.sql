-- uses: current_pages, axis_signature
SELECT *, true AS refreshed FROM axis_signature
UNION ALL
SELECT *, false FROM axis_snapshots ANTI JOIN current_pages USING (table_id, batch_id)
