-- uses: all_comparisons
SELECT rule, year, status, count(*) AS n_keys, count(*) FILTER (NOT ok) AS n_failed,
    max(abs(diff)) AS max_abs_diff
FROM all_comparisons GROUP BY ALL
