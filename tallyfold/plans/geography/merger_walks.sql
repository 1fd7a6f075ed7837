-- The whole path from each code, one step at a time. Base year 9999 stands for no limit.
-- uses: effective_events
WITH RECURSIVE links AS (
    SELECT base_year::SMALLINT AS base_year, old_code, successor_code
    FROM (SELECT *, unnest([2010, 2020, 9999]) AS base_year FROM effective_events)
    WHERE year <= base_year
    QUALIFY row_number() OVER (
        PARTITION BY base_year, old_code ORDER BY year DESC, successor_code DESC) = 1
), walks AS (
    SELECT base_year, old_code AS code, [old_code] AS path, successor_code AS next_code FROM links
    UNION ALL
    SELECT w.base_year, code, list_append(path, next_code), successor_code
    FROM walks w LEFT JOIN links l ON l.base_year = w.base_year AND old_code = next_code
    WHERE NOT list_contains(path, next_code)
)
SELECT * FROM walks WHERE next_code IS NULL OR list_contains(path, next_code)
