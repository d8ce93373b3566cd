SELECT trans_id, s.store_key, s.prod_key, trans_dt, sales_qty, sales_amt, inventory_on_hand_qty,
       if(out_of_stock_flg = 1, 'no_stock', 'low_stock') AS alert
FROM retail_sales s JOIN retail_inventory i ON i.store_key = s.store_key AND i.prod_key = s.prod_key AND i.cal_dt = s.trans_dt
WHERE out_of_stock_flg = 1 OR inventory_on_hand_qty < sales_qty
