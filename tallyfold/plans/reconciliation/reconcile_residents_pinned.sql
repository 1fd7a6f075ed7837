WITH sides AS (
    SELECT 'C5' AS rule, year,
        coalesce(sum(persons) FILTER (family = 'population'), 0)::BIGINT AS hub,
        coalesce(sum(persons) FILTER (family = 'daynight'), 0)::BIGINT AS other
    FROM person_facts
    WHERE area_code NOT LIKE '%000' AND ((family = 'population' AND sex_code = '0')
        OR (family = 'daynight' AND class_code = '0'))
    GROUP BY ALL
), pins (year, pin) AS (
    VALUES (1990, 326357), (1995, 130973), (2000, 228561), (2005, 482341)
)
SELECT sides.*, hub - other AS diff,
    CASE WHEN year IN (1980, 1985, 2025) THEN 'scope_out' WHEN pin IS NOT NULL THEN 'known_diff'
         WHEN diff = 0 THEN 'match' ELSE 'mismatch' END AS status,
    CASE status WHEN 'scope_out' THEN other = 0 ELSE diff = coalesce(pin, 0) END AS ok
FROM sides LEFT JOIN pins USING (year)
