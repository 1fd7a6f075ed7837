-- uses: negative_cells
WITH sizes AS (
    SELECT family, count(*) AS n_rows, count(*) FILTER (has_null) AS null_rows
    FROM (
        SELECT family, persons IS NULL AS has_null FROM person_facts
        UNION ALL
        SELECT family, households IS NULL OR household_members IS NULL FROM household_facts
    )
    GROUP BY ALL
)
SELECT sizes.*, count(pinned) AS negative_cells, count(*) FILTER (pinned) AS pinned_cells,
    coalesce(bool_and(pinned), true) AS ok
FROM sizes LEFT JOIN negative_cells USING (family)
GROUP BY ALL
