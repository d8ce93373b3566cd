WITH observed AS (
    SELECT store_key, prod_key, ln(sum(sales_qty)::DOUBLE) AS y, ln(min(sales_price)::DOUBLE) AS x
    FROM retail_sales
    WHERE store_key IS NOT NULL AND prod_key IS NOT NULL AND trans_dt IS NOT NULL AND sales_qty > 0 AND sales_price > 0
    GROUP BY store_key, prod_key, trans_dt
), centred AS (
    SELECT store_key, prod_key, x - avg(x) OVER listing AS dx, y - avg(y) OVER listing AS dy, x > min(x) OVER listing AS is_dearer
    FROM observed
    WINDOW listing AS (PARTITION BY store_key, prod_key)
)
SELECT prod_key, count(*) AS observations, count(DISTINCT store_key) AS stores,
       CASE WHEN bool_or(is_dearer) THEN sum(dx * dy) / sum(dx * dx) END AS elasticity
FROM centred
GROUP BY prod_key
HAVING count(*) >= 30
