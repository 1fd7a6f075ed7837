-- uses: national_conservation, area_orphans, dangling_successors, stale_successors
SELECT *, findings = 0 AS passed FROM (
    SELECT 'conservation' AS check_name, count(*) AS findings, true AS blocking
    FROM national_conservation WHERE family = 'population' AND NOT ok
    UNION ALL
    SELECT 'conservation_empty', (count(*) = 0)::BIGINT, true
    FROM national_conservation WHERE family = 'population'
    UNION ALL SELECT 'orphans', count(*), true FROM area_orphans
    UNION ALL SELECT 'dangling', count(*), false FROM dangling_successors
    UNION ALL SELECT 'stale', count(*), false FROM stale_successors
)
