WITH weeks AS {{sale_weeks}}
SELECT store_key, prod_key, w.week_start, w.sales_amt,
       sum(e.sales_amt) FILTER (e.week_start = w.week_start - 7) AS previous_week_amt,
       sum(e.sales_amt) FILTER (e.week_start = w.week_start - 364) AS year_ago_amt,
       sum(e.sales_amt) FILTER (e.week_start BETWEEN w.week_start - 21 AND w.week_start) AS trailing_4w_amt,
       CASE WHEN year_ago_amt > 0 THEN w.sales_amt::DOUBLE / year_ago_amt::DOUBLE END AS year_ratio
FROM weeks w JOIN weeks e USING (store_key, prod_key)
GROUP BY store_key, prod_key, w.week_start, w.sales_amt
