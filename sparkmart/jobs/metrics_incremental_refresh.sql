WITH weeks AS (
    SELECT file_name, date_trunc('week', trans_dt)::DATE AS week_start, store_key, prod_key,
           {'line_count': count(*), 'sales_qty': coalesce(sum(sales_qty), 0),
            'sales_amt': coalesce(sum(sales_amt), 0), 'sales_cost': coalesce(sum(sales_cost), 0)} AS figures
    FROM {{landed_sales}}
    WHERE store_key IS NOT NULL AND prod_key IS NOT NULL AND trans_dt IS NOT NULL
    GROUP BY file_name, week_start, store_key, prod_key
)
SELECT week_start, store_key, prod_key,
       CASE WHEN earlier.figures IS NULL THEN 'inserted' WHEN later.figures IS NULL THEN 'deleted'
            WHEN earlier.figures = later.figures THEN 'unchanged' ELSE 'updated' END AS change_type,
       unnest(later.figures)
FROM (SELECT * FROM weeks WHERE file_name = 'sales_2023-07-29.csv') earlier
FULL JOIN (SELECT * FROM weeks WHERE file_name = 'sales_2023-07-30.csv') later USING (week_start, store_key, prod_key)
