-- uses: folded_editions
SELECT area_code, area_name, area_level, class_code AS household_type_code,
    class_label AS household_type, year, amount AS households, members AS household_members,
    is_current
FROM folded_editions
WHERE family = 'households'
