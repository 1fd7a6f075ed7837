-- uses: all_facts
WITH sides AS (
    SELECT family, sex_code, class_code, year,
        coalesce(sum(amount) FILTER (tier = 'nation'), 0)::BIGINT AS hub,
        coalesce(sum(amount) FILTER (tier = 'prefecture'), 0)::BIGINT AS other
    FROM all_facts
    WHERE tier <> 'municipal' AND family IN ('age5year', 'households', 'family_type', 'labor_force',
        'industry', 'occupation_major12', 'occupation_major10')
    GROUP BY ALL
)
SELECT 'G_' || family AS rule, * EXCLUDE (family), hub - other AS diff,
    CASE WHEN (family IN ('industry', 'occupation_major12') AND year IN (1995, 2000))
            OR (family = 'occupation_major10' AND year BETWEEN 1950 AND 1975) THEN 'scope_out'
         WHEN (family = 'labor_force' AND year IN (1950, 1960, 1965, 1985))
            OR (family = 'occupation_major10' AND year BETWEEN 1980 AND 1995)
            OR (family = 'age5year' AND year BETWEEN 1920 AND 1955 AND year <> 1940)
            OR (family = 'households' AND year = 1960) THEN 'known_diff'
         WHEN diff = 0 THEN 'match' ELSE 'mismatch' END AS status,
    CASE status WHEN 'scope_out' THEN other = 0 ELSE status <> 'mismatch' END AS ok
FROM sides
