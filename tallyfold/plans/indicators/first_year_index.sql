-- uses: household_size
SELECT area_code, year, first_value(year) OVER life AS first_year,
    round(1000 * households / nullif(first_value(households) OVER life, 0)) / 10
        AS households_index,
    round(1000 * household_members / nullif(first_value(household_members) OVER life, 0)) / 10
        AS members_index
FROM household_size
WINDOW life AS (PARTITION BY area_code ORDER BY year)
