WITH ranked AS (
    SELECT *, row_number() OVER best_first AS rank_no, sum(revenue) OVER best_first AS so_far, sum(revenue) OVER () AS total
    FROM (SELECT prod_key, sum(sales_amt) AS revenue FROM retail_sales WHERE prod_key IS NOT NULL GROUP BY prod_key)
    WHERE revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, prod_key)
)
SELECT prod_key, revenue, rank_no, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN so_far - revenue < 0.80 * total THEN 'A' WHEN so_far - revenue < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
