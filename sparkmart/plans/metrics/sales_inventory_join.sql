SELECT trans_id, store_key, prod_key, trans_dt, sales_qty, sales_amt,
       inventory_on_hand_qty, inventory_on_order_qty, out_of_stock_flg, wk_num, yr_wk_num
FROM {{all_pairs}}
