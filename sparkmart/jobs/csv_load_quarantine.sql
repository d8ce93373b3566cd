SELECT line_no, outcome,
       CASE WHEN outcome = 'bad_value' THEN
           ['cal_dt', 'store_key', 'prod_key', 'inventory_on_hand_qty', 'inventory_on_order_qty', 'out_of_stock_flg',
            'waste_qty', 'promotion_flg', 'next_delivery_dt'][bad_place] END AS bad_column,
       v[1]::DATE AS cal_dt, v[2]::BIGINT AS store_key, v[3]::BIGINT AS prod_key,
       v[4]::DECIMAL(38, 2) AS inventory_on_hand_qty, v[5]::DECIMAL(38, 2) AS inventory_on_order_qty,
       v[6]::INTEGER AS out_of_stock_flg, v[7]::DECIMAL(38, 2) AS waste_qty, v[8]::BOOLEAN AS promotion_flg,
       v[9]::DATE AS next_delivery_dt, CASE WHEN outcome <> 'loaded' THEN line_text END AS raw_line
FROM (
    SELECT *, CASE WHEN outcome = 'loaded' AND starts_with(file_name, 'inventory_') THEN f END AS v
    FROM {{checked_lines}}
)
WHERE file_name = 'inventory_2023-07-30.csv'
