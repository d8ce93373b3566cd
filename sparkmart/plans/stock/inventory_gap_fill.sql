WITH counts AS (SELECT * FROM {{stock_days}} WHERE on_hand IS NOT NULL),
series AS (
    SELECT store_key, prod_key, unnest(generate_series(min(cal_dt), max(cal_dt), INTERVAL 1 DAY))::DATE AS cal_dt
    FROM counts
    GROUP BY store_key, prod_key
)
SELECT s.*, c.on_hand, c.cal_dt AS counted_on, (s.cal_dt - c.cal_dt)::INTEGER AS days_stale
FROM series s ASOF JOIN counts c ON c.store_key = s.store_key AND c.prod_key = s.prod_key AND c.cal_dt <= s.cal_dt
