"""Spark pipelines for price forecasting: ingestion, quality, features, models and monitoring."""

__version__ = "0.1.0"
