-- uses: effective_events, known_areas
SELECT old_code, successor_code, year, kind
FROM effective_events
WHERE successor_code NOT IN (
    SELECT area_code FROM known_areas UNION SELECT old_code FROM effective_events)
