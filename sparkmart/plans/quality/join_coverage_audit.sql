WITH lines AS (
    SELECT store_key, prod_key, trans_dt, coalesce(sales_amt, 0) AS amount,
           (SELECT count(*) FROM retail_inventory v
            WHERE v.store_key = s.store_key AND v.prod_key = s.prod_key AND v.cal_dt = s.trans_dt) AS i,
           (SELECT count(*) FROM retail_calendar WHERE cal_dt = s.trans_dt) AS c
    FROM retail_sales s
)
SELECT store_key,
       CASE WHEN store_key IS NULL OR prod_key IS NULL OR trans_dt IS NULL THEN 'null_key'
            WHEN i = 0 THEN 'no_inventory' WHEN c = 0 THEN 'no_calendar'
            WHEN i * c > 1 THEN 'multiplied' ELSE 'once' END AS fate,
       count(*) AS line_count, sum(amount) AS sales_amt, sum(i * c)::BIGINT AS joined_rows, sum(amount * i * c) AS joined_amt
FROM lines
GROUP BY store_key, fate
