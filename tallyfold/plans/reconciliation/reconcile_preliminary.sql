-- uses: population_prefecture_series, population_series_publish
WITH sums AS (
    SELECT left(area_code, 2) AS pref_code, sex_code,
        coalesce(sum(population) FILTER (is_hub), 0)::BIGINT AS hub,
        coalesce(sum(population) FILTER (NOT is_hub), 0)::BIGINT AS other
    FROM (
        SELECT *, true AS is_hub FROM population_prefecture_series
        UNION ALL
        SELECT *, false FROM population_series_publish
    )
    WHERE data_status = 'preliminary' GROUP BY ALL
)
SELECT 'P1' AS rule, *, hub - other AS diff, if(hub = other, 'match', 'mismatch') AS status,
    hub = other AS ok
FROM sums
UNION ALL
SELECT 'P2', *, hub - other, 'bound', hub >= other AND (other > 0 OR hub = 0) FROM sums
