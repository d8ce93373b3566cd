SELECT bucket_name, table_name, file_date, bucket_name || '/' || object_key AS location, size_bytes,
       count(*) OVER versions_of_table AS versions
FROM {{landing_listing}}
WHERE date_form = 'iso'
WINDOW versions_of_table AS (PARTITION BY bucket_name, table_name)
QUALIFY file_date = max(file_date) OVER versions_of_table
