WITH all_rows(table_name, whole_row, row_key, is_fact, store, product, day) AS (
    SELECT 'retail_sales', to_json(t), trans_id || '/' || prod_key, true, store_key, prod_key, trans_dt FROM retail_sales t
    UNION ALL
    SELECT 'retail_inventory', to_json(t), cal_dt || '/' || store_key || '/' || prod_key, true, store_key, prod_key, cal_dt
    FROM retail_inventory t
    UNION ALL SELECT 'retail_store', to_json(t), store_key::VARCHAR, false, NULL, NULL, NULL FROM retail_store t
    UNION ALL SELECT 'retail_product', to_json(t), prod_key::VARCHAR, false, NULL, NULL, NULL FROM retail_product t
    UNION ALL SELECT 'retail_calendar', to_json(t), cal_dt::VARCHAR, false, NULL, NULL, NULL FROM retail_calendar t
), keyed AS (
    SELECT *, count(*) OVER same_key AS key_rows, count(DISTINCT whole_row) OVER same_key AS key_variants
    FROM all_rows
    WINDOW same_key AS (PARTITION BY table_name, row_key)
), tables(table_name, is_fact) AS (
    VALUES ('retail_sales', true), ('retail_inventory', true),
           ('retail_store', false), ('retail_product', false), ('retail_calendar', false)
)
SELECT table_name, count(whole_row) AS row_count, count(whole_row) - count(DISTINCT whole_row) AS surplus_copies,
       count(whole_row) - count(row_key) AS null_key_rows,
       count(DISTINCT row_key) FILTER (key_rows > 1) AS repeated_keys,
       count(DISTINCT row_key) FILTER (key_variants > 1) AS conflicting_keys,
       if(is_fact, count(store) - count(*) FILTER (store IN (SELECT store_key FROM retail_store)), NULL) AS unknown_store_rows,
       if(is_fact, count(product) - count(*) FILTER (product IN (SELECT prod_key FROM retail_product)), NULL) AS unknown_product_rows,
       if(is_fact, count(day) - count(*) FILTER (day IN (SELECT cal_dt FROM retail_calendar)), NULL) AS unknown_date_rows
FROM tables LEFT JOIN keyed USING (table_name, is_fact)
GROUP BY table_name, is_fact
