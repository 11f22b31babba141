"""Compressor queries over a data directory containing `leituras_compressor`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.compressor import reports
from millrace.plans.compressor.stability import sensor_stability
from millrace.sources.scratch import create_scratch_folder
from millrace.sources.tables import read_table, table_path

_TABLE = "leituras_compressor"


def _read_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, _TABLE)


def compressor_daily_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings routed to each model, plus incomplete and late readings, per compressor and day."""
    return reports.daily_routing(_read_raw_readings(spark, data_dir))


def compressor_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest readings for each compressor."""
    return reports.latest_readings(_read_raw_readings(spark, data_dir))


def compressor_sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each sensor's daily mean from the training data."""
    return reports.sensor_drift(_read_raw_readings(spark, data_dir))
