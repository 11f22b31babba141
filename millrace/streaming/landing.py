"""Exactly-once ingestion of telemetry readings into a landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.plans.compressor.readings import branch, delay_micros, is_late
from millrace.sources.schemas import TABLE_SCHEMAS
from millrace.sources.tables import read_parquet
from millrace.streaming.runner import (
    DEFAULT_OPTIONS,
    StreamOptions,
    distinct_readings,
    start,
)

_SCHEMA = {
    **TABLE_SCHEMAS["leituras_compressor"],
    "delay_us": "bigint",
    "late": "boolean",
    "branch": "string",
}


def start_landing(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Append deduplicated readings to a table partitioned by branch. Late readings are flagged, never dropped."""
    enriched_df = distinct_readings(spark, source, options).withColumns(
        {"delay_us": delay_micros(), "late": is_late(), "branch": branch()}
    )
    writer = (
        enriched_df.writeStream.format("parquet")
        .partitionBy("branch")
        .option("path", f"{output}/readings")
    )
    return start(spark, writer, output, options)


def read_landed_readings(spark: SparkSession, output: str) -> DataFrame:
    """Return the readings ingested so far."""
    return read_parquet(spark, f"{output}/readings", _SCHEMA)
