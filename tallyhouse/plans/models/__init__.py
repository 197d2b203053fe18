"""Models trained on sales history: forecasts, customer clusters and recommendations."""
