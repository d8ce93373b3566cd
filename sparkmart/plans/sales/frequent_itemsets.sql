WITH RECURSIVE contents AS (
    SELECT DISTINCT trans_id, prod_key FROM retail_sales WHERE trans_id IS NOT NULL AND prod_key IS NOT NULL
), occurrences AS (
    SELECT trans_id, prod_key, prod_key::VARCHAR AS itemset, 1 AS item_count,
           count(*) OVER (PARTITION BY prod_key) AS basket_count
    FROM contents
    UNION ALL
    SELECT c.trans_id, c.prod_key, o.itemset || ',' || c.prod_key, o.item_count + 1,
           count(*) OVER (PARTITION BY o.itemset, c.prod_key)
    FROM occurrences o JOIN contents c ON c.trans_id = o.trans_id AND c.prod_key > o.prod_key
    WHERE o.basket_count >= 20
)
SELECT DISTINCT itemset, item_count, basket_count FROM occurrences WHERE basket_count >= 20
