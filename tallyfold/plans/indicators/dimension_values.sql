-- uses: all_facts
SELECT *, row_number() OVER (PARTITION BY family, tier, dimension ORDER BY code) AS list_order
FROM (
    SELECT family, tier, 'area' AS dimension, area_code AS code FROM all_facts
    UNION SELECT family, tier, 'year', year::VARCHAR FROM all_facts
    UNION SELECT family, tier, 'class', class_code FROM all_facts
)
