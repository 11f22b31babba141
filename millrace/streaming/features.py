"""Point-in-time seven-day rolling features for each reading, using the history available when it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.rolling import BUCKET_SCHEMA, STATISTICS_SCHEMA, floor_division
from millrace.plans.compressor.features import WEEK, by_input
from millrace.plans.compressor.readings import pack_inputs
from millrace.sources.incremental import IncrementalTable
from millrace.sources.scratch import materialize
from millrace.streaming.runner import (
    DEFAULT_OPTIONS,
    StreamOptions,
    distinct_readings,
    start_batches,
)

_READING_SCHEMA = {
    "leitura_id": "bigint",
    "compressor_id": "bigint",
    "horario_leitura": "timestamp_ntz",
    "input_values": "array<double>",
}
_HOURS_PER_DAY = 24


def _with_week(summaries: DataFrame) -> DataFrame:
    return summaries.withColumn("week", floor_division(col("bucket"), WEEK.buckets))


class ReadingHistory:
    """All past readings (partitioned by day, sorted by hour) and hourly moments per compressor (partitioned by week)."""

    def __init__(self, spark: SparkSession, output: str):
        schema = {**_READING_SCHEMA, "hour": "bigint", "day": "bigint"}
        self.readings = IncrementalTable(
            spark, f"{output}/history", schema, partition_column="day"
        )
        self._hours = IncrementalTable(
            spark,
            f"{output}/hours",
            {**BUCKET_SCHEMA, "week": "bigint"},
            merge=lambda partial_stats: _with_week(WEEK.merge(partial_stats)),
            partition_column="week",
        )

    def rows(self, buckets: set[int]) -> DataFrame:
        readings = self.readings.read({hour // _HOURS_PER_DAY for hour in buckets})
        return readings.filter(col("hour").isin(buckets)).select(*_READING_SCHEMA)

    def summaries(self, periods: set[int]) -> DataFrame:
        return self._hours.read_unmerged(periods)

    def add(self, batch_id: int, new_readings: DataFrame) -> None:
        self._hours.add(batch_id, _with_week(WEEK.summarize(new_readings)))
        bucketed_df = new_readings.withColumns(
            {
                "hour": WEEK.bucket(),
                "day": floor_division(WEEK.bucket(), _HOURS_PER_DAY),
            }
        )
        self.readings.add(batch_id, bucketed_df.sortWithinPartitions("day", "hour"))


def _feature_table(spark: SparkSession, output: str) -> IncrementalTable:
    return IncrementalTable(
        spark, f"{output}/features", {**_READING_SCHEMA, **STATISTICS_SCHEMA}
    )


def start_rolling_features(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Write the seven-day features of each incoming reading to an append-only table.

    Readings can arrive arbitrarily late, so the history cannot expire. It is stored in tables because
    per-compressor state would grow without bound within individual tasks. Each batch reads raw
    readings only for the hours in which its windows start and end.
    """
    features = _feature_table(spark, output)
    history = ReadingHistory(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_readings = materialize(batch_df, spark)
        features.add(batch_id, WEEK.on_arrival(new_readings, "recebido_em", history))
        history.add(batch_id, new_readings)

    readings = pack_inputs(distinct_readings(spark, source, options)).select(
        *_READING_SCHEMA, "recebido_em"
    )
    return start_batches(readings, process_batch, history.readings, output, options)


def read_streamed_features(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored features, one row per reading and input."""
    return by_input(_feature_table(spark, output).read())
