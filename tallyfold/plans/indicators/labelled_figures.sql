-- Every figure summed over its batches, with its class looked up in the code lists.
-- uses: all_facts
SELECT f.*, label, parent_code, from_age
FROM (
    SELECT family, tier, area_code, sex_code, nationality_code, class_code, year,
        CASE WHEN family = 'age5year' AND tier <> 'municipal' THEN 'age5year_long'
             ELSE family
        END AS scheme,
        sum(amount)::BIGINT AS amount, sum(members)::BIGINT AS members
    FROM all_facts GROUP BY ALL
) f
LEFT JOIN code_labels l ON l.scheme = f.scheme AND code = class_code
