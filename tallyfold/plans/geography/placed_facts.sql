-- All facts with the code that their area has in 2020.
-- uses: all_facts, successor_closure
SELECT f.*, coalesce(c.base_code, area_code) AS base_code
FROM all_facts f LEFT JOIN (SELECT *, 'municipal' AS tier FROM successor_closure) c
    ON c.code = area_code AND c.tier = f.tier AND base_year = 2020
