"""Weekly retail demand forecasting on Apache Spark: from raw orders to monitored forecasts."""

__version__ = "0.1.0"
