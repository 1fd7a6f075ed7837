WITH candidates AS (
    SELECT table_id, survey_year, code, parent_code
    FROM area_nodes JOIN source_tables USING (table_id)
    WHERE coalesce(name, '') NOT LIKE '%旧%' AND (parent_code = '13100' OR list_contains(
        coalesce(muni_levels, CASE WHEN survey_year BETWEEN 1980 AND 2005 THEN [3] ELSE [4, 6] END),
        coalesce(level, 0)))
)
SELECT table_id, survey_year, code AS area_code FROM candidates
EXCEPT
SELECT table_id, survey_year, parent_code FROM candidates
