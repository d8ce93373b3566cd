SELECT *, CASE WHEN new_copies < old_copies THEN 'removed'
               WHEN trans_dt > DATE '2023-07-29' THEN 'new_day' ELSE 'backdated' END AS change_type
FROM (
    SELECT * EXCLUDE (file_name),
           count(*) FILTER (file_name = 'sales_2023-07-29.csv') AS old_copies,
           count(*) FILTER (file_name = 'sales_2023-07-30.csv') AS new_copies
    FROM {{landed_sales}}
    GROUP BY ALL
)
WHERE old_copies <> new_copies
