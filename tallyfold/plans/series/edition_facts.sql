-- uses: completed_editions, edition_leaves
SELECT family, area_code, area_name, area_level, 0::BIGINT AS batch_id, class_code, year, sex_code,
    nationality_code, amount, members
FROM (
    FROM completed_editions SEMI JOIN edition_leaves USING (table_id, area_code)
    WHERE tier = 'municipal' AND area_code NOT LIKE '%000'
    UNION ALL
    FROM completed_editions
    WHERE area_code LIKE '%000'
    QUALIFY count(DISTINCT tier) OVER (PARTITION BY family, year, area_code = '00000') = 1
        OR tier = CASE
            WHEN family IN ('population', 'age3class') AND area_code = '00000' THEN 'municipal'
            ELSE 'long'
        END
)
