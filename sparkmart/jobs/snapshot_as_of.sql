SELECT * FROM retail_sales WHERE trans_dt <= DATE '2023-07-30'
