-- Every sale line with every inventory row of its store, product and date, and every calendar row of that date.
SELECT s.*, i.inventory_on_hand_qty, i.inventory_on_order_qty, i.out_of_stock_flg, c.wk_num, c.yr_wk_num
FROM retail_sales s
JOIN retail_inventory i ON i.store_key = s.store_key AND i.prod_key = s.prod_key AND i.cal_dt = s.trans_dt
JOIN retail_calendar c ON c.cal_dt = s.trans_dt
