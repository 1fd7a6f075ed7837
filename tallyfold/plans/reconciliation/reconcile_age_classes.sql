-- uses: placed_facts
WITH sides AS (
    SELECT 'C2' AS rule, base_code AS area_code, sex_code,
        CASE WHEN family = 'age3class' THEN class_code
             WHEN class_code <= '130' THEN '1' WHEN class_code <= '230' THEN '2' ELSE '3'
        END AS age3_code, year,
        coalesce(sum(amount) FILTER (family = 'age3class'), 0)::BIGINT AS hub,
        coalesce(sum(amount) FILTER (family = 'age5year'), 0)::BIGINT AS other
    FROM placed_facts
    WHERE tier = 'municipal' AND ((family = 'age3class' AND class_code IN ('1', '2', '3'))
        OR (family = 'age5year' AND nationality_code = '0' AND class_code BETWEEN '110' AND '310'))
    GROUP BY ALL
)
SELECT *, hub - other AS diff,
    CASE WHEN year = 2025 THEN 'scope_out' WHEN year = 2005 THEN 'known_diff'
         WHEN diff = 0 THEN 'match' ELSE 'mismatch' END AS status,
    CASE status WHEN 'scope_out' THEN other = 0 WHEN 'known_diff' THEN diff >= 0
         ELSE diff = 0 END AS ok
FROM sides
