SELECT bucket_name, file_date, min(modified_at) AS first_at, max(modified_at) AS ready_at,
       last(table_name ORDER BY modified_at, table_name) AS last_feed,
       (max(modified_at) AT TIME ZONE 'UTC')::DATE > file_date AS is_late
FROM {{landing_listing}}
WHERE date_form = 'iso' AND table_name IN ('calendar', 'inventory', 'product', 'sales', 'store')
GROUP BY bucket_name, file_date
HAVING count(DISTINCT table_name) = 5
