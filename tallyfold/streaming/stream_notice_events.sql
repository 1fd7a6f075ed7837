-- uses: notice_events
SELECT year, kind, count(*) AS n_events, count(DISTINCT old_code) AS n_old_codes,
    count(DISTINCT successor_code) AS n_successors
FROM notice_events GROUP BY ALL
