-- Where the files are cut is left open, so there is no file number here.
-- uses: fold_to_base
SELECT family, area_code, year, sex_code, nationality_code, class_code, persons,
    row_number() OVER whole AS row_no, row_number() OVER whole AS csv_row_no
FROM fold_to_base
WINDOW whole AS (
    PARTITION BY family ORDER BY area_code, year, sex_code, nationality_code, class_code)
