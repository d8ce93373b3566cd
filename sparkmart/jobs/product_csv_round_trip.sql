SELECT * FROM retail_product
