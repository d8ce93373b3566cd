SELECT s.trans_id, s.store_key, s.prod_key, s.trans_dt, s.sales_qty,
       c.cal_dt AS counted_on, c.on_hand AS opening_on_hand, s.sales_qty > c.on_hand AS exceeds_stock
FROM retail_sales s
ASOF LEFT JOIN (SELECT * FROM {{stock_days}} WHERE on_hand IS NOT NULL) c
    ON c.store_key = s.store_key AND c.prod_key = s.prod_key AND c.cal_dt < s.trans_dt
