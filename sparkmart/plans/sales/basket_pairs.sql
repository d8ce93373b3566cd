WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY prod_key) AS baskets
    FROM (SELECT DISTINCT trans_id, prod_key FROM retail_sales WHERE trans_id IS NOT NULL AND prod_key IS NOT NULL)
)
SELECT a.prod_key AS prod_a, b.prod_key AS prod_b, count(*) AS pair_baskets, a.baskets AS a_baskets, b.baskets AS b_baskets,
       count(*) / a.baskets AS confidence,
       count(*) * (SELECT count(DISTINCT trans_id) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents a JOIN contents b ON a.trans_id = b.trans_id AND a.prod_key < b.prod_key
GROUP BY a.prod_key, b.prod_key, a.baskets, b.baskets
HAVING count(*) >= 5
