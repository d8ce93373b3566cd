WITH positions AS (
    SELECT store_key, prod_key, cal_dt AS stock_date, inventory_on_hand_qty AS on_hand,
           coalesce(inventory_on_order_qty, 0) AS on_order
    FROM retail_inventory
    WHERE cal_dt BETWEEN DATE '2023-07-03' AND DATE '2023-07-30' AND inventory_on_hand_qty IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_key, prod_key ORDER BY cal_dt DESC, on_hand DESC, on_order DESC) = 1
), sold AS (
    SELECT store_key, prod_key, sum(sales_qty) AS sold_28d
    FROM retail_sales
    WHERE trans_dt BETWEEN DATE '2023-07-03' AND DATE '2023-07-30'
    GROUP BY ALL
)
SELECT *, 4 * on_hand::DOUBLE / sold_28d::DOUBLE AS weeks_of_supply, TRY_CAST(ceil(sold_28d * 0.25 - on_hand - on_order) AS BIGINT) AS order_qty
FROM positions JOIN sold USING (store_key, prod_key)
WHERE sold_28d > 0 AND 4 * (on_hand + on_order) < sold_28d
