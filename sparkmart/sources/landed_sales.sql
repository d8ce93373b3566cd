-- The well-formed rows of all sales files.
SELECT file_name, f[1]::BIGINT AS trans_id, f[2]::BIGINT AS prod_key, f[3]::BIGINT AS store_key,
       f[4]::DATE AS trans_dt, f[5]::INTEGER AS trans_time, f[6]::DECIMAL(38, 2) AS sales_qty,
       f[7]::DECIMAL(38, 2) AS sales_price, f[8]::DECIMAL(38, 2) AS sales_amt, f[9]::DECIMAL(38, 2) AS discount,
       f[10]::DECIMAL(38, 2) AS sales_cost, f[11]::DECIMAL(38, 2) AS sales_mgrn, f[12]::DECIMAL(38, 2) AS ship_cost
FROM (
    SELECT file_name, CASE WHEN outcome = 'loaded' AND starts_with(file_name, 'sales_') THEN f END AS f
    FROM {{checked_lines}}
)
WHERE f IS NOT NULL
