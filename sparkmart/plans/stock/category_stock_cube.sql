SELECT grouping(category_key, store_type_cd, promotion_flg)::INTEGER AS rolled_up, category_key, store_type_cd, promotion_flg,
       count(*) AS row_count, 100 * (1 - avg(out_of_stock_flg)) AS in_stock_percentage, coalesce(sum(waste_qty), 0) AS waste_qty
FROM retail_inventory
LEFT JOIN (SELECT prod_key, min(category_key) AS category_key FROM retail_product GROUP BY prod_key) USING (prod_key)
LEFT JOIN (SELECT store_key, min(store_type_cd) AS store_type_cd FROM retail_store GROUP BY store_key) USING (store_key)
GROUP BY CUBE (category_key, store_type_cd, promotion_flg)
HAVING count(*) > 0
