SELECT run_date, wk_num, store_key, prod_key, count(*) AS pair_count, sum(sales_qty) AS sum_sales_qty,
       sum(sales_amt) AS sum_sales_amt, sum(inventory_on_hand_qty) AS stock_level
FROM {{all_pairs}}
JOIN (VALUES (DATE '2023-07-28'), (DATE '2023-07-29'), (DATE '2023-07-30')) AS runs(run_date) ON trans_dt <= run_date
GROUP BY ALL
