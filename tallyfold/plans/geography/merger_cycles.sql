-- uses: merger_walks
SELECT code, list_min(path[entrance:]) AS cycle_code, len(path[entrance:])::INT AS cycle_length,
    (entrance - 1)::INT AS steps_to_cycle
FROM (SELECT *, list_position(path, next_code) AS entrance FROM merger_walks)
WHERE base_year = 9999 AND entrance < len(path)
