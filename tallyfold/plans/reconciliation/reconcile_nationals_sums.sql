-- uses: placed_facts
WITH nationals AS (
    FROM placed_facts WHERE tier = 'municipal' AND family = 'age5year' AND nationality_code = '1'
), sides AS (
    SELECT 'J2' AS rule, base_code AS area_code, sex_code, year,
        coalesce(sum(amount) FILTER (class_code = '100'), 0)::BIGINT AS hub,
        coalesce(sum(amount) FILTER (class_code <> '100'), 0)::BIGINT AS other
    FROM nationals GROUP BY ALL
    UNION ALL
    SELECT 'J3', base_code, '0', year,
        coalesce(sum(amount) FILTER (sex_code = '0'), 0)::BIGINT,
        coalesce(sum(amount) FILTER (sex_code <> '0'), 0)::BIGINT
    FROM nationals WHERE class_code = '100' AND sex_code IN ('0', '1', '2') GROUP BY ALL
)
SELECT *, hub - other AS diff,
    CASE WHEN rule = 'J2' AND year = 2005 THEN 'known_diff'
         WHEN diff = 0 THEN 'match' ELSE 'mismatch' END AS status,
    CASE status WHEN 'known_diff' THEN diff >= 0 ELSE diff = 0 END AS ok
FROM sides
