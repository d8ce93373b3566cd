"""Models trained on the tables with MLlib or plain aggregations. Predictions are column expressions."""
