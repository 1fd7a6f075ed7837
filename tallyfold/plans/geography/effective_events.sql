SELECT * FROM (
    SELECT *, 'parsed' AS origin FROM merger_events ANTI JOIN event_overrides USING (old_code)
    UNION
    SELECT *, 'override' FROM event_overrides
)
WHERE old_code IS NOT NULL AND successor_code <> ''
