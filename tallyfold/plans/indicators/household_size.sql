SELECT *, round(100 * household_members / nullif(households, 0)) / 100 AS avg_members
FROM (
    SELECT area_code, year, sum(households)::BIGINT AS households,
        sum(household_members)::BIGINT AS household_members
    FROM household_facts WHERE family = 'households' AND class_code = '110' GROUP BY ALL
)
