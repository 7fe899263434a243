"""Analytics for market price bars on PySpark: loading, profiling, indicators and forecasts."""
