-- uses: placed_facts
WITH sides AS (
    SELECT 'J1' AS rule, base_code AS area_code, sex_code, year,
        coalesce(sum(amount) FILTER (family = 'population'), 0)::BIGINT AS hub,
        coalesce(sum(amount) FILTER (family = 'age5year'), 0)::BIGINT AS other
    FROM placed_facts
    WHERE tier = 'municipal' AND (family = 'population'
        OR (family = 'age5year' AND nationality_code = '1' AND class_code = '100'))
    GROUP BY ALL
)
SELECT *, hub - other AS diff,
    CASE WHEN year IN (1980, 1985, 2025) THEN 'scope_out' ELSE 'bound' END AS status,
    CASE status WHEN 'scope_out' THEN other = 0 ELSE diff >= 0 AND (other > 0 OR hub = 0) END AS ok
FROM sides
