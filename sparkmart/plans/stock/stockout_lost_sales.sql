WITH stock AS {{stock_days}},
baselines AS (
    SELECT o.store_key, o.prod_key, o.cal_dt, o.sales_amt AS actual_amt,
           count(b.cal_dt)::INTEGER AS baseline_days, (sum(b.sales_amt) * 100)::HUGEINT AS cents
    FROM (SELECT * FROM stock WHERE is_out) o
    LEFT JOIN (SELECT * FROM stock WHERE NOT is_out) b
        ON b.store_key = o.store_key AND b.prod_key = o.prod_key AND b.cal_dt BETWEEN o.cal_dt - 28 AND o.cal_dt - 1
    GROUP BY o.store_key, o.prod_key, o.cal_dt, o.sales_amt
), expected AS (
    SELECT * EXCLUDE (cents),
           (sign(cents) * ((2 * abs(cents) + baseline_days) // nullif(2 * baseline_days, 0)))::DECIMAL(36, 0) * 0.01 AS expected_amt
    FROM baselines
)
SELECT *, CASE WHEN baseline_days > 0 THEN greatest(expected_amt - actual_amt, 0) END AS lost_amt FROM expected
