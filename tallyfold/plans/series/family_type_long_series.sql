-- uses: completed_editions
SELECT area_code, area_name, area_level, class_code AS family_type_code, class_label AS family_type,
    class_level AS family_type_level, year, amount AS households, members AS household_members,
    is_current
FROM completed_editions
WHERE family = 'family_type' AND tier = 'long'
