-- uses: placed_facts
WITH counts AS (
    SELECT base_code AS area_code, family AS series, year, sum(amount)::BIGINT AS amount
    FROM placed_facts
    WHERE year BETWEEN 1985 AND 2020 AND ((family = 'population' AND sex_code = '0')
        OR (family = 'households' AND class_code = '110'))
    GROUP BY ALL
)
SELECT c.*, round(1000 * c.amount / nullif(b.amount, 0)) / 10 AS index_value
FROM counts c JOIN counts b USING (area_code, series)
WHERE b.year = 1985
