-- The walks without corrections are taken here, one step at a time.
-- uses: merger_walks
WITH RECURSIVE links AS (
    SELECT old_code, successor_code FROM merger_events
    WHERE year <= 2020 AND successor_code <> ''
    QUALIFY row_number() OVER (PARTITION BY old_code ORDER BY year DESC, successor_code DESC) = 1
), areas AS (
    SELECT area_code, year AS last_year, sum(persons)::BIGINT AS last_population
    FROM person_facts
    WHERE family = 'population' AND sex_code = '0' AND year <= 2020 AND area_code NOT LIKE '%000'
    GROUP BY area_code, year
    QUALIFY year = max(year) OVER (PARTITION BY area_code)
), uncorrected AS (
    SELECT area_code, [area_code] AS path FROM areas
    UNION ALL
    SELECT area_code, list_append(path, successor_code)
    FROM uncorrected JOIN links ON old_code = path[-1]
    WHERE NOT list_contains(path, successor_code)
), compared AS (
    SELECT areas.*, base_before, coalesce(path, [area_code]) AS walk, walk[-1] AS base_after
    FROM areas
    JOIN (SELECT area_code, arg_max(path[-1], len(path)) AS base_before FROM uncorrected GROUP BY 1)
        USING (area_code)
    LEFT JOIN merger_walks ON code = area_code AND base_year = 2020
), lists AS (
    SELECT (SELECT list(area_code) FROM areas WHERE last_year = 2020) AS alive,
        (SELECT list(old_code) FROM event_overrides) AS corrected
)
SELECT area_code, base_before, base_after,
    CASE WHEN list_contains(alive, base_before)
         THEN if(list_contains(alive, base_after), 'moved', 'orphaned')
         ELSE if(list_contains(alive, base_after), 'resolved', 'still_orphan') END AS effect,
    [step FOR step IN walk IF list_contains(corrected, step)][1] AS override_code,
    last_year, last_population
FROM compared, lists
WHERE base_before <> base_after
