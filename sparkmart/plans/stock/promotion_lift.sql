SELECT prod_key, count(*) FILTER (is_promo) AS promo_days, count(*) FILTER (NOT is_promo) AS base_days,
       count(*) FILTER (is_promo AND is_out) AS promo_out_days, count(*) FILTER (NOT is_promo AND is_out) AS base_out_days,
       avg(sales_qty) FILTER (is_promo) AS promo_mean_qty, avg(sales_qty) FILTER (NOT is_promo) AS base_mean_qty,
       CASE WHEN base_mean_qty > 0 THEN promo_mean_qty / base_mean_qty END AS lift
FROM {{stock_days}}
GROUP BY prod_key
