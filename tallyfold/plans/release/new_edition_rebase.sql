-- uses: notice_events
WITH RECURSIVE links AS (
    SELECT old_code, successor_code
    FROM (
        SELECT * FROM (FROM merger_events UNION FROM notice_events)
        ANTI JOIN event_overrides USING (old_code)
        UNION
        SELECT * FROM event_overrides
    )
    WHERE old_code IS NOT NULL AND successor_code <> '' AND year <= 2025
    QUALIFY row_number() OVER (PARTITION BY old_code ORDER BY year DESC, successor_code DESC) = 1
), walks AS (
    SELECT old_code AS code, [old_code] AS path FROM links
    UNION ALL
    SELECT code, list_append(path, successor_code)
    FROM walks JOIN links ON old_code = path[-1]
    WHERE NOT list_contains(path, successor_code)
), closure AS (
    SELECT code, arg_max(path[-1], len(path)) AS base_code FROM walks GROUP BY ALL
), municipal AS (
    SELECT * FROM person_facts WHERE family = 'population' AND area_code NOT LIKE '%000'
), sums AS (
    SELECT coalesce(base_code, area_code) AS area_code, sex_code, year,
        sum(persons)::BIGINT AS population
    FROM municipal LEFT JOIN closure ON code = area_code GROUP BY ALL
), names AS (
    SELECT area_code, min(area_name) AS area_name FROM municipal WHERE year = 2025 GROUP BY ALL
)
SELECT area_code, area_name, sex_code, year, population,
    CASE WHEN year = 2025 THEN 'preliminary' ELSE 'confirmed' END AS data_status
FROM sums LEFT JOIN names USING (area_code)
