SELECT bucket_name, file_date + 1 AS check_date, feed, bucket_name || '/' || feed || '_' || file_date || '.csv' AS location
FROM (
    SELECT DISTINCT bucket_name, (modified_at AT TIME ZONE 'UTC')::DATE AS file_date,
           unnest(['calendar', 'inventory', 'product', 'sales', 'store']) AS feed
    FROM landing_objects
)
