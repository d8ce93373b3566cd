SELECT week_start, store_key, (row_number() OVER (store_week ORDER BY sales_amt DESC, prod_key))::INTEGER AS rank_no,
       prod_key, prod_name, sales_amt,
       CASE WHEN sum(sales_amt) OVER store_week > 0
            THEN sales_amt::DOUBLE / (sum(sales_amt) OVER store_week)::DOUBLE END AS revenue_share
FROM {{sale_weeks}}
LEFT JOIN (SELECT prod_key, min(prod_name) AS prod_name FROM retail_product GROUP BY prod_key) USING (prod_key)
WINDOW store_week AS (PARTITION BY week_start, store_key)
QUALIFY rank_no <= 5
