WITH stock AS {{stock_days}},
out_days AS (
    SELECT d.*, coalesce(p.is_out, false) AS continues, coalesce(n.is_out, false) AS goes_on, n.has_zero_flag AS restocked
    FROM stock d
    LEFT JOIN stock p ON p.store_key = d.store_key AND p.prod_key = d.prod_key AND p.cal_dt = d.cal_dt - 1
    LEFT JOIN stock n ON n.store_key = d.store_key AND n.prod_key = d.prod_key AND n.cal_dt = d.cal_dt + 1
    WHERE d.is_out
)
SELECT s.store_key, s.prod_key, s.cal_dt AS start_date, e.cal_dt AS end_date, (e.cal_dt - s.cal_dt + 1)::INTEGER AS day_count,
       if(e.restocked, 'restocked', 'unknown') AS ended_by, coalesce(s.on_order > 0, false) AS had_order
FROM (SELECT * FROM out_days WHERE NOT continues) s
ASOF JOIN (SELECT * FROM out_days WHERE NOT goes_on) e
    ON e.store_key = s.store_key AND e.prod_key = s.prod_key AND e.cal_dt >= s.cal_dt
