-- The distinct merger events in the boundary notices.
WITH lines AS (
    SELECT left(effective_date, 4)::SMALLINT AS year,
        unnest(regexp_split_to_array(reason, '\r\n|\r|\n')) AS line
    FROM boundary_notices
    WHERE regexp_matches(effective_date, '^[0-9]{4}')
), tokens AS (
    SELECT *,
        regexp_extract_all(line, '\(([0-9][0-9A-Za-z]{4})\)', 1) AS codes,
        nullif(regexp_extract(line, '\(([0-9][0-9A-Za-z]{4})\)を新設', 1), '') AS founded_code,
        regexp_extract_all(line, '([^\s\pZ、,，()（）]+)を新設', 1)[-1] AS founded_name,
        regexp_extract_all(line, '[^\s\pZ、,，()（）]+\([0-9][0-9A-Za-z]{4}\)') AS pairs
    FROM lines
), kinds AS (
    SELECT *, CASE
        WHEN len(codes) < 2 THEN NULL
        WHEN regexp_matches(line, '区の新設|区の再編|郡の|分割|分離')
            AND NOT regexp_matches(line, '編入|合併') THEN NULL
        WHEN line LIKE '%政令指定都市%' THEN '政令指定都市'
        WHEN line LIKE '%編入%' THEN '編入'
        WHEN line LIKE '%合併%' AND line LIKE '%新設%' THEN '新設合併'
        WHEN regexp_matches(line, '名称変更|市制施行|町制施行|区域変更') THEN '改称'
    END AS kind
    FROM tokens
), changes AS (
    SELECT unnest(codes) AS old_code, codes[-1] AS successor_code, year, kind
    FROM kinds WHERE kind = '編入'
    UNION ALL
    SELECT unnest(codes),
        coalesce(founded_code, [pair[-6:-2] FOR pair IN pairs IF pair[:-8] = founded_name][-1]),
        year, kind
    FROM kinds WHERE kind = '新設合併'
    UNION ALL
    SELECT codes[1], codes[-1], year, kind FROM kinds WHERE kind = '改称'
)
SELECT * FROM changes WHERE old_code <> successor_code
UNION
SELECT codes[1], codes[2], year, kind FROM kinds WHERE kind = '政令指定都市'
