-- uses: current_pages
SELECT table_id, batch_id,
    coalesce(table_info ->> '@id', '') AS dataset_id,
    coalesce(table_info ->> '$.STAT_NAME."$"', '') AS stat_name,
    coalesce(table_info ->> '$.TITLE."$"', '') AS title,
    coalesce(table_info ->> '$.GOV_ORG."$"', '') AS provider,
    coalesce(table_info ->> 'SURVEY_DATE', '') AS survey_date,
    '出典：「' || stat_name || ' ' || title || '」を加工して作成' AS citation
FROM current_pages
WHERE is_first
