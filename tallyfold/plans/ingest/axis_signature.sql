-- uses: download_axes
SELECT table_id, batch_id, axis_id, axis_name,
    CASE WHEN axis_id NOT IN ('area', 'time')
         THEN list_sort(list_distinct([entry ->> '@code' FOR entry IN entries]))
    END AS codes
FROM download_axes
