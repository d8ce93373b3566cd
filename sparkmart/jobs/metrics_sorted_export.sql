SELECT row_number() OVER (
           ORDER BY wk_num NULLS FIRST, store_key, prod_key, sales_qty NULLS FIRST,
                    inventory_on_hand_qty NULLS FIRST, out_of_stock_flg NULLS FIRST) AS row_no, *
FROM (
    SELECT wk_num, store_key, prod_key, sales_qty, inventory_on_hand_qty, out_of_stock_flg,
           count(*) AS pair_count, sum(sales_amt) AS sum_sales_amt
    FROM {{all_pairs}}
    GROUP BY ALL
)
