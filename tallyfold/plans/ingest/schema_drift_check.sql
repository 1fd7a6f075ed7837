-- uses: current_pages, axis_signature
WITH landed AS (
    SELECT * FROM axis_signature SEMI JOIN axis_snapshots USING (table_id, batch_id)
), approved AS (
    SELECT * FROM axis_snapshots SEMI JOIN current_pages USING (table_id, batch_id)
), shared AS (
    SELECT table_id, batch_id, axis_id, l.axis_name <> a.axis_name AS renamed,
        l.codes AS new_codes, a.codes AS old_codes
    FROM landed l JOIN approved a USING (table_id, batch_id, axis_id)
)
SELECT table_id, batch_id, '' AS axis_id, 'no_snapshot' AS change, '' AS code
FROM current_pages ANTI JOIN axis_snapshots USING (table_id, batch_id)
UNION
SELECT table_id, batch_id, axis_id, 'axis_added', ''
FROM landed ANTI JOIN approved USING (table_id, batch_id, axis_id)
UNION
SELECT table_id, batch_id, axis_id, 'axis_removed', ''
FROM approved ANTI JOIN landed USING (table_id, batch_id, axis_id)
UNION
SELECT table_id, batch_id, axis_id, 'axis_renamed', '' FROM shared WHERE renamed
UNION
SELECT table_id, batch_id, axis_id, 'code_added', code
FROM (SELECT *, unnest(new_codes) AS code FROM shared) WHERE NOT list_contains(old_codes, code)
UNION
SELECT table_id, batch_id, axis_id, 'code_removed', code
FROM (SELECT *, unnest(old_codes) AS code FROM shared) WHERE NOT list_contains(new_codes, code)
