WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM cube_pages
), nodes AS (
    SELECT *,
        document -> '$.GET_STATS_DATA.RESULT.STATUS' AS status,
        document -> '$.GET_STATS_DATA.STATISTICAL_DATA' AS data,
        data -> '$.RESULT_INF.NEXT_KEY' AS next_key,
        CASE WHEN json_type(status) IN ('BIGINT', 'UBIGINT') THEN status::BIGINT END AS code
    FROM parsed
), judged AS (
    SELECT *, CASE
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN code <> 0 THEN 'api_error'
        WHEN code IS NULL
            OR json_type(data, '$.RESULT_INF') IS DISTINCT FROM 'OBJECT'
            OR json_type(data, '$.TABLE_INF') IS DISTINCT FROM 'OBJECT'
            OR NOT json_exists(data, '$.CLASS_INF.CLASS_OBJ')
            OR NOT json_exists(data, '$.DATA_INF.VALUE')
            OR NOT regexp_full_match(next_key::VARCHAR, 'null|-?[0-9]+|"[0-9]+"')
        THEN 'bad_skeleton'
    END AS reason
    FROM nodes
)
SELECT page_id, table_id, batch_id, reason IS NULL AS ok, reason,
    CASE WHEN reason = 'api_error' THEN code END AS api_status
FROM judged
