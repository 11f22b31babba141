"""Spark jobs that turn raw operational records into warehouses, forecasts and model decisions."""

__version__ = "0.1.0"
