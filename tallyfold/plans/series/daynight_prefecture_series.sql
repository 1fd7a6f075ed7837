-- uses: completed_editions, leaf_areas
SELECT code AS area_code, label AS area_name, 2::TINYINT AS area_level,
    class_code AS daynight_code, class_label AS daynight, year,
    sum(amount)::BIGINT AS population, true AS is_current
FROM completed_editions e SEMI JOIN leaf_areas USING (table_id, area_code)
JOIN code_labels ON scheme = 'prefecture' AND code = left(e.area_code, 2) || '000'
WHERE family = 'daynight' AND tier = 'municipal'
GROUP BY ALL
