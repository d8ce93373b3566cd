-- One row per store, product and date of the inventory, with that day's sales.
SELECT stock.*, coalesce(sold.qty, 0) AS sales_qty, coalesce(sold.amt, 0) AS sales_amt
FROM (
    SELECT store_key, prod_key, cal_dt, max(inventory_on_hand_qty) AS on_hand, max(inventory_on_order_qty) AS on_order,
           coalesce(max(waste_qty) FILTER (inventory_on_hand_qty IS NOT NULL), 0) AS counted_waste,
           max(next_delivery_dt) AS announced, count(*) FILTER (out_of_stock_flg = 1) > 0 AS is_out,
           count(*) FILTER (out_of_stock_flg = 0) > 0 AS has_zero_flag, count(*) FILTER (promotion_flg) > 0 AS is_promo
    FROM retail_inventory
    WHERE store_key IS NOT NULL AND prod_key IS NOT NULL AND cal_dt IS NOT NULL
    GROUP BY store_key, prod_key, cal_dt
) stock
LEFT JOIN (
    SELECT store_key, prod_key, trans_dt AS cal_dt, sum(sales_qty) AS qty, sum(sales_amt) AS amt FROM retail_sales GROUP BY ALL
) sold USING (store_key, prod_key, cal_dt)
