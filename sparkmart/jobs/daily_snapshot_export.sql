SELECT export_no, feed, feed || '_2023-07-30.csv' AS file_name, rows_unloaded
FROM (
    SELECT 1, 'inventory', count(*) FROM retail_inventory WHERE cal_dt <= DATE '2023-07-30'
    UNION ALL SELECT 2, 'sales', count(*) FROM retail_sales WHERE trans_dt <= DATE '2023-07-30'
    UNION ALL SELECT 3, 'store', count(*) FROM retail_store
    UNION ALL SELECT 4, 'product', count(*) FROM retail_product
    UNION ALL SELECT 5, 'calendar', count(*) FROM retail_calendar
) AS exports(export_no, feed, rows_unloaded)
