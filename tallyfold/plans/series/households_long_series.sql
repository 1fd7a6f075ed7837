-- uses: completed_editions
SELECT area_code, area_name, area_level, class_code AS household_type_code,
    class_label AS household_type, year, amount AS households, members AS household_members,
    is_current
FROM completed_editions
WHERE family = 'households' AND tier = 'long' AND area_code NOT IN ('00100', '00200')
