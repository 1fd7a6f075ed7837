-- uses: placed_facts
WITH sides AS (
    SELECT 'C4' AS rule, left(base_code, 2) AS pref_code, sex_code, least(from_age, 85) AS age_band,
        year, coalesce(sum(amount) FILTER (tier = 'prefecture'), 0)::BIGINT AS hub,
        coalesce(sum(amount) FILTER (tier = 'municipal'), 0)::BIGINT AS other
    FROM placed_facts JOIN code_labels ON code = class_code
        AND scheme = CASE tier WHEN 'prefecture' THEN 'age5year_long'
                               WHEN 'municipal' THEN family END
    WHERE family = 'age5year' AND nationality_code = '0' AND from_age IS NOT NULL
    GROUP BY ALL
), pins (year, pin) AS (
    VALUES (1980, 8666), (1985, 8600), (1990, 8648), (1995, 8508), (2000, 8160), (2005, 28574)
)
SELECT sides.*, hub - other AS diff,
    CASE WHEN year < 1980 THEN 'scope_out' WHEN pin IS NOT NULL THEN 'known_diff'
         WHEN diff = 0 THEN 'match' ELSE 'mismatch' END AS status,
    CASE status WHEN 'scope_out' THEN other = 0
         WHEN 'known_diff' THEN sum(abs(hub - other)) OVER (PARTITION BY year) = pin
         ELSE diff = 0 END AS ok
FROM sides LEFT JOIN pins USING (year)
