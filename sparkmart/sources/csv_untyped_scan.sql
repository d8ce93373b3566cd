SELECT f[1] AS trans_id, f[2] AS prod_key, f[3] AS store_key, f[4] AS trans_dt, f[5] AS trans_time,
       f[6] AS sales_qty, f[7] AS sales_price, f[8] AS sales_amt, f[9] AS discount, f[10] AS sales_cost,
       f[11] AS sales_mgrn, f[12] AS ship_cost
FROM {{feed_fields}}
WHERE file_name = 'sales_2023-07-30.csv' AND line_text <> ''
