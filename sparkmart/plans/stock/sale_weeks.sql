-- Quantity and revenue per store, product and week.
SELECT store_key, prod_key, date_trunc('week', trans_dt)::DATE AS week_start,
       coalesce(sum(sales_qty), 0) AS sales_qty, coalesce(sum(sales_amt), 0) AS sales_amt
FROM retail_sales
WHERE store_key IS NOT NULL AND prod_key IS NOT NULL AND trans_dt IS NOT NULL
GROUP BY store_key, prod_key, week_start
