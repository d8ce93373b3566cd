SELECT yr_wk_num, store_key, category_key, count(*) AS line_count, coalesce(sum(sales_qty), 0) AS sales_qty,
       coalesce(sum(sales_amt), 0) AS sales_amt, coalesce(sum(sales_cost), 0) AS sales_cost,
       coalesce(sum(sales_amt), 0)::DOUBLE / nullif(sum(sales_qty), 0)::DOUBLE AS avg_price
FROM retail_sales
LEFT JOIN (SELECT prod_key, min(category_key) AS category_key FROM retail_product GROUP BY prod_key) USING (prod_key)
LEFT JOIN (SELECT cal_dt, min(yr_wk_num) AS yr_wk_num FROM retail_calendar GROUP BY cal_dt) ON cal_dt = trans_dt
GROUP BY yr_wk_num, store_key, category_key
