-- uses: merger_walks
SELECT base_year, code, path[-1] AS base_code FROM merger_walks WHERE base_year <> 9999
