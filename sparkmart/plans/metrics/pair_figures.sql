-- The first ten metrics per week, store, product and situation, over an enclosing statement's table "pairs".
WITH sums AS (
    SELECT wk_num, store_key, prod_key, situation,
           sum(sales_qty) AS units, sum(sales_amt) AS revenue, sum(sales_cost) AS cost,
           sum(on_hand) AS stock, sum(on_order) AS orders, avg(flag) AS mean_flag,
           count(*) FILTER (on_hand < sales_qty) AS low_pairs, count(*) FILTER (flag = 1) AS out_pairs,
           sum(if(flag = 1, sales_amt - on_hand, 0)) AS out_margin, sum(if(flag = 1, sales_amt, 0)) AS out_revenue
    FROM (
        SELECT *, inventory_on_hand_qty AS on_hand, inventory_on_order_qty AS on_order, out_of_stock_flg AS flag
        FROM pairs
    )
    GROUP BY ALL
), priced AS (
    SELECT *, (abs(revenue) * 100)::HUGEINT AS a, nullif((abs(units) * 100)::HUGEINT, 0) AS b,
           sign(revenue) * sign(units) * ((200 * a + b) // (2 * b)) AS price_cents
    FROM sums
)
SELECT wk_num, store_key, prod_key,
       TRY_CAST(units AS DECIMAL(18, 2)) AS sum_sales_qty, TRY_CAST(revenue AS DECIMAL(18, 2)) AS sum_sales_amt,
       TRY_CAST(price_cents::DECIMAL(36, 0) * 0.01 AS DECIMAL(18, 2)) AS avg_price,
       stock::DOUBLE AS stock_level, orders::DOUBLE AS order_level, TRY_CAST(cost AS DECIMAL(18, 2)) AS sales_cost,
       100 * (1 - mean_flag) AS in_stock_store_percentage, low_pairs AS low_stock_level,
       out_margin::DOUBLE AS potential_low_stock_level, out_revenue::DOUBLE AS no_stock_impact,
       situation, units, out_pairs
FROM priced
