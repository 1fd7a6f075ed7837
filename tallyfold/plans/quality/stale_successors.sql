-- uses: effective_events, merger_walks, known_areas
SELECT old_code, successor_code, year, kind, area_code AS terminal_code, last_seen
FROM effective_events
LEFT JOIN merger_walks ON code = successor_code AND base_year = 9999
JOIN known_areas ON area_code = coalesce(path[-1], successor_code)
WHERE last_seen < year
