WITH stock AS {{stock_days}}
SELECT d.store_key, d.prod_key, d.cal_dt, p.announced AS old_date, d.announced AS new_date,
       (d.announced - p.announced)::INTEGER AS days_added, d.on_order, d.is_out AS is_out_of_stock
FROM stock d JOIN stock p ON p.store_key = d.store_key AND p.prod_key = d.prod_key AND p.cal_dt = d.cal_dt - 1
WHERE d.announced > p.announced AND d.on_order = p.on_order AND d.on_order > 0
