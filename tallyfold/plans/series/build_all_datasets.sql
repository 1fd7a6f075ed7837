-- uses: population_series_publish, population_raw_series, age3_municipal_series
-- uses: age5_municipal_series, daynight_municipal_series, households_municipal_series
-- uses: family_type_municipal_series, labor_municipal_series, industry_municipal_series
-- uses: occupation_municipal_series, population_prefecture_series, daynight_prefecture_series
-- uses: age3_prefecture_series, age5_long_series, households_long_series, family_type_long_series
-- uses: labor_long_series, industry_long_series, occupation_long_series
WITH published (dataset, area_code, year, figure) AS (
    SELECT 'population_series_publish', area_code, year, population
    FROM population_series_publish
    UNION ALL
    SELECT 'population_raw_series', area_code, year, population
    FROM population_raw_series
    UNION ALL
    SELECT 'age3_municipal_series', area_code, year, population
    FROM age3_municipal_series
    UNION ALL
    SELECT 'age5_municipal_series', area_code, year, population
    FROM age5_municipal_series
    UNION ALL
    SELECT 'daynight_municipal_series', area_code, year, population
    FROM daynight_municipal_series
    UNION ALL
    SELECT 'households_municipal_series', area_code, year, households
    FROM households_municipal_series
    UNION ALL
    SELECT 'family_type_municipal_series', area_code, year, households
    FROM family_type_municipal_series
    UNION ALL
    SELECT 'labor_municipal_series', area_code, year, population
    FROM labor_municipal_series
    UNION ALL
    SELECT 'industry_municipal_series', area_code, year, workers
    FROM industry_municipal_series
    UNION ALL
    SELECT 'occupation_municipal_series', area_code, year, workers
    FROM occupation_municipal_series
    UNION ALL
    SELECT 'population_prefecture_series', area_code, year, population
    FROM population_prefecture_series
    UNION ALL
    SELECT 'daynight_prefecture_series', area_code, year, population
    FROM daynight_prefecture_series
    UNION ALL
    SELECT 'age3_prefecture_series', area_code, year, population
    FROM age3_prefecture_series
    UNION ALL
    SELECT 'age5_long_series', area_code, year, population
    FROM age5_long_series
    UNION ALL
    SELECT 'households_long_series', area_code, year, households
    FROM households_long_series
    UNION ALL
    SELECT 'family_type_long_series', area_code, year, households
    FROM family_type_long_series
    UNION ALL
    SELECT 'labor_long_series', area_code, year, population
    FROM labor_long_series
    UNION ALL
    SELECT 'industry_long_series', area_code, year, workers
    FROM industry_long_series
    UNION ALL
    SELECT 'occupation_long_series', area_code, year, workers
    FROM occupation_long_series
)
SELECT dataset, count(*) AS n_rows, count(DISTINCT area_code) AS n_areas, min(year) AS first_year,
    max(year) AS last_year, sum(coalesce(figure, 0))::BIGINT AS measure_sum
FROM published GROUP BY ALL
