WITH stock AS (
    SELECT date_trunc('week', cal_dt)::DATE AS week_start, store_key, prod_key,
           count(*) AS all_days, count(*) FILTER (is_out) AS out_days,
           last(on_hand ORDER BY cal_dt) FILTER (on_hand IS NOT NULL) AS closing_on_hand,
           last(on_order ORDER BY cal_dt) FILTER (on_hand IS NOT NULL) AS closing_on_order
    FROM {{stock_days}}
    GROUP BY ALL
)
SELECT week_start, store_key, prod_key, coalesce(sold.sales_qty, 0) AS sales_qty, coalesce(sold.sales_amt, 0) AS sales_amt,
       coalesce(all_days, 0)::INTEGER AS stock_days, coalesce(out_days, 0)::INTEGER AS out_of_stock_days,
       closing_on_hand, closing_on_order, 100 * (all_days - out_days) / all_days AS in_stock_percentage,
       CASE WHEN sold.sales_qty > 0 THEN closing_on_hand::DOUBLE / sold.sales_qty::DOUBLE END AS weeks_of_supply
FROM {{sale_weeks}} AS sold FULL JOIN stock USING (week_start, store_key, prod_key)
