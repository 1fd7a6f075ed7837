-- uses: placed_facts
WITH measured AS (
    SELECT *, unnest([amount, members]) AS figure,
        unnest(CASE family WHEN 'households' THEN ['H1', 'H2'] ELSE ['F1', 'F2'] END) AS rule
    FROM placed_facts WHERE family IN ('households', 'family_type') AND tier <> 'nation'
), sides AS (
    SELECT rule, left(base_code, 2) AS pref_code, class_code, year,
        coalesce(sum(figure) FILTER (tier = 'prefecture'), 0)::BIGINT AS hub,
        coalesce(sum(figure) FILTER (tier = 'municipal'), 0)::BIGINT AS other
    FROM measured GROUP BY ALL
), pins (rule, year, pin) AS (
    VALUES ('H1', 1985, 2324), ('H1', 1990, 2368), ('H1', 1995, 2420), ('H1', 2000, 2488)
)
SELECT sides.*, hub - other AS diff,
    CASE WHEN (rule = 'H1' AND year <= 1980) OR (rule = 'H2' AND year <= 2010)
            OR (rule IN ('F1', 'F2') AND year IN (1995, 2000))
            OR (rule = 'F2' AND year IN (2015, 2020)) THEN 'scope_out'
         WHEN pin IS NOT NULL THEN 'known_diff'
         WHEN diff = 0 THEN 'match' ELSE 'mismatch' END AS status,
    CASE status WHEN 'scope_out' THEN other = 0
         WHEN 'known_diff' THEN sum(abs(hub - other)) OVER (PARTITION BY rule, year) = pin
         ELSE diff = 0 END AS ok
FROM sides LEFT JOIN pins USING (rule, year)
