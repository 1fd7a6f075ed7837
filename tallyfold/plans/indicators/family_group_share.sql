WITH sums AS (
    SELECT area_code, year, CASE class_code
            WHEN '100' THEN 'total' WHEN '130' THEN 'couple' WHEN '140' THEN 'couple_children'
            WHEN '150' THEN 'lone_parent' WHEN '160' THEN 'lone_parent' WHEN '170' THEN 'extended'
            WHEN '280' THEN 'non_relatives' WHEN '290' THEN 'single' WHEN '999' THEN 'unknown'
        END AS family_group,
        sum(households)::BIGINT AS households
    FROM household_facts WHERE family = 'family_type' GROUP BY ALL
)
SELECT g.*, round(1000 * g.households / nullif(t.households, 0)) / 10 + 0 AS share_pct
FROM sums g JOIN sums t USING (area_code, year)
WHERE g.family_group <> 'total' AND t.family_group = 'total'
