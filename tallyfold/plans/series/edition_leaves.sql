-- The leaf areas of the decoded tables and of those that land as pages.
-- uses: leaf_areas, area_hierarchy
WITH landed_candidates AS (
    SELECT table_id, code, parent_code
    FROM area_hierarchy JOIN source_tables USING (table_id)
    WHERE name NOT LIKE '%旧%' AND (parent_code = '13100' OR list_contains(
        coalesce(muni_levels, CASE WHEN survey_year BETWEEN 1980 AND 2005 THEN [3] ELSE [4, 6] END),
        level))
)
SELECT table_id, area_code FROM leaf_areas
UNION (
    SELECT table_id, code FROM landed_candidates
    EXCEPT
    SELECT table_id, parent_code FROM landed_candidates
)
