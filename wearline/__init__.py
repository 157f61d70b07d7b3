"""Predictive maintenance on Spark: sensor data ingestion, remaining useful life (RUL) models and drift reports."""

__version__ = "0.1.0"
