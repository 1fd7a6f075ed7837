-- uses: placed_facts
WITH sides AS (
    SELECT rule, base_code AS area_code, sex_code, year,
        coalesce(sum(amount) FILTER (family = 'population'), 0)::BIGINT AS hub,
        coalesce(sum(amount) FILTER (family <> 'population'), 0)::BIGINT AS other
    FROM (SELECT *, unnest(['C1', 'C3']) AS rule FROM placed_facts WHERE tier = 'municipal')
    WHERE family = 'population'
        OR (rule = 'C1' AND family = 'age5year' AND nationality_code = '0' AND class_code = '100')
        OR (rule = 'C3' AND family = 'age3class' AND class_code = '0')
    GROUP BY ALL
)
SELECT *, hub - other AS diff,
    CASE WHEN year = 2025 THEN 'scope_out' WHEN rule = 'C1' AND year = 2005 THEN 'known_diff'
         WHEN diff = 0 THEN 'match' ELSE 'mismatch' END AS status,
    CASE status WHEN 'scope_out' THEN other = 0 WHEN 'known_diff' THEN diff >= 0
         ELSE diff = 0 END AS ok
FROM sides
