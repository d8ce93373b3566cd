WITH retail_sales AS (
    SELECT * FROM {{landed_sales}} WHERE file_name = 'sales_2023-07-30.csv'
), retail_inventory AS (
    SELECT * FROM {{csv_load_quarantine}} WHERE outcome = 'loaded'
), retail_calendar AS (
    SELECT TRY_CAST(f[1] AS DATE) AS cal_dt, TRY_CAST(f[6] AS INTEGER) AS wk_num, TRY_CAST(f[7] AS INTEGER) AS yr_wk_num
    FROM {{checked_lines}}
    WHERE file_name = 'calendar_2023-07-30.csv' AND outcome = 'loaded'
)
SELECT * FROM {{inventory_metrics_two_level}}
