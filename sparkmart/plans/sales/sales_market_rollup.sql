SELECT month_start,
       CASE grouping(market_key, submarket_key, store_key)
           WHEN 0 THEN 'store' WHEN 1 THEN 'submarket' WHEN 3 THEN 'market' ELSE 'all' END AS level_name,
       market_key, submarket_key, store_key, count(*) AS line_count, count(DISTINCT trans_id) AS baskets,
       coalesce(sum(sales_amt), 0) AS sales_amt, coalesce(sum(sales_cost), 0) AS sales_cost,
       coalesce(sum(sales_amt), 0) - coalesce(sum(sales_cost), 0) AS margin
FROM (SELECT *, date_trunc('month', trans_dt)::DATE AS month_start FROM retail_sales WHERE trans_dt IS NOT NULL)
LEFT JOIN (
    SELECT store_key, min(market_key) AS market_key, min(submarket_key) AS submarket_key FROM retail_store GROUP BY store_key
) USING (store_key)
GROUP BY month_start, ROLLUP (market_key, submarket_key, store_key)
