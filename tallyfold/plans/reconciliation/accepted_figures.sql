-- The accepted differences without their pins and their wording.
-- uses: all_comparisons, national_conservation
SELECT rule, year, sum(abs(diff))::BIGINT AS observed, bool_and(ok) AS accepted,
    CASE
        WHEN status = 'scope_out' THEN 'not_covered'
        WHEN rule IN ('C1', 'C2', 'C4', 'J2') AND year = 2005 THEN 'unknown_age'
        WHEN rule = 'C5' THEN 'population_base'
        WHEN rule = 'H1' THEN 'cross_prefecture_merger'
        WHEN rule = 'G_occupation_major10' THEN 'class_boundaries'
        ELSE 'separate_tabulations'
    END AS cause
FROM all_comparisons WHERE status IN ('scope_out', 'known_diff') GROUP BY rule, year, status
UNION ALL
SELECT 'N_' || family, year, abs(diff), ok, 'unassigned_residents'
FROM national_conservation WHERE year = 1980
