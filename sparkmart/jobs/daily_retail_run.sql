WITH exported AS {{snapshot_as_of}}
SELECT * FROM (WITH retail_sales AS (SELECT * FROM exported) SELECT * FROM {{inventory_metrics_two_level}})
