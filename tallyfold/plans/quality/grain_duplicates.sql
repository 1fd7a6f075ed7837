SELECT table_id, batch_id, tab_code, cat01_code, cat02_code, cat03_code, cat04_code, cat05_code,
    area_code, left(time_code, 4) AS year_text, count(*) AS n_rows,
    count(DISTINCT time_code) AS n_time_codes, count(DISTINCT value) AS n_values
FROM cube_cells
GROUP BY ALL HAVING count(*) > 1
