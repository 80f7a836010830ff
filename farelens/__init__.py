"""Taxi-fare analytics on Spark: data quality, features, models, drift and serving."""

__version__ = "0.1.0"
