SELECT * EXCLUDE (file_name)
FROM {{landed_sales}}
WHERE file_name IN ('sales_2023-07-31.csv.tmp', 'sales_2023-07-30.csv', 'sales_extra.csv', 'sales_2023-07-29.csv')
  AND file_name NOT IN (SELECT file_name FROM {{checked_lines}} WHERE outcome <> 'loaded')
