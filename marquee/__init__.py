"""Feature engineering and revenue forecasting for film releases and store sales, on Apache Spark."""

__version__ = "0.1.0"
