WITH deliveries AS (
    SELECT bucket_name, table_name AS feed, file_date,
           greatest((modified_at AT TIME ZONE 'UTC')::DATE - file_date, 0)::INTEGER AS days_late, size_bytes,
           size_bytes / lag(if(size_bytes > 0, size_bytes, NULL) IGNORE NULLS)
               OVER (PARTITION BY bucket_name, table_name ORDER BY file_date) AS growth
    FROM {{landing_listing}}
    WHERE date_form = 'iso' AND table_name IN ('calendar', 'inventory', 'product', 'sales', 'store')
)
SELECT *, CASE WHEN size_bytes = 0 THEN 'empty' WHEN growth IS NULL THEN 'first'
               WHEN growth < 0.9 THEN 'shrunk' WHEN growth > 2 THEN 'swollen' ELSE 'usual' END AS verdict
FROM deliveries
