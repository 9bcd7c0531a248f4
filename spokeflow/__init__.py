"""Bike-share analytics on Spark: demand, station and rebalancing metrics from raw rental data."""

__version__ = "0.1.0"
