SELECT brand, yr_qtr_num, count(DISTINCT prod_key) AS products, coalesce(sum(sales_amt), 0) AS sales_amt,
       coalesce(sum(sales_mgrn), 0) AS sales_mgrn, coalesce(sum(ship_cost), 0) AS ship_cost,
       CASE WHEN sum(sales_amt) > 0 THEN coalesce(sum(sales_mgrn), 0)::DOUBLE / sum(sales_amt)::DOUBLE END AS margin_rate,
       count(*) FILTER (sales_mgrn <> sales_amt - sales_cost) AS mismatched_lines
FROM retail_sales
LEFT JOIN (
    SELECT prod_key, min(nullif(lower(trim(brand_name, ' ')), '')) AS brand FROM retail_product GROUP BY prod_key
) USING (prod_key)
LEFT JOIN (SELECT cal_dt, min(yr_qtr_num) AS yr_qtr_num FROM retail_calendar GROUP BY cal_dt) ON cal_dt = trans_dt
GROUP BY brand, yr_qtr_num
