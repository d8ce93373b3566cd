SELECT * FROM {{cdc_precombine}}
