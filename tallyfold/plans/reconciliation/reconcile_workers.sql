-- uses: placed_facts
WITH sides AS (
    SELECT CASE family WHEN 'industry' THEN 'I1' WHEN 'labor_force' THEN 'L1' ELSE 'O1' END AS rule,
        left(base_code, 2) AS pref_code, class_code, year,
        coalesce(sum(amount) FILTER (tier = 'prefecture'), 0)::BIGINT AS hub,
        coalesce(sum(amount) FILTER (tier = 'municipal'), 0)::BIGINT AS other
    FROM placed_facts
    WHERE family IN ('industry', 'occupation_major12', 'labor_force') AND tier <> 'nation'
    GROUP BY ALL
)
SELECT *, hub - other AS diff,
    CASE WHEN rule = 'L1' AND year < 2005 THEN 'scope_out'
         WHEN diff = 0 THEN 'match' ELSE 'mismatch' END AS status,
    CASE status WHEN 'scope_out' THEN other = 0 ELSE diff = 0 END AS ok
FROM sides
