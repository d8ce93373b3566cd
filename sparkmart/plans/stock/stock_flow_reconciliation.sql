WITH counts AS (SELECT * FROM {{stock_days}} WHERE on_hand IS NOT NULL),
checked AS (
    SELECT c.*, c.on_hand - p.on_hand + c.counted_waste + c.sales_qty AS balance
    FROM counts c JOIN counts p ON p.store_key = c.store_key AND p.prod_key = c.prod_key AND p.cal_dt = c.cal_dt - 1
)
SELECT store_key, prod_key, date_trunc('month', cal_dt)::DATE AS month_start, count(*)::INTEGER AS checked_days,
       sum(sales_qty) AS sold_qty, sum(counted_waste) AS waste_qty,
       sum(greatest(balance, 0)) AS received_qty, sum(greatest(-balance, 0)) AS lost_qty
FROM checked
GROUP BY store_key, prod_key, month_start
