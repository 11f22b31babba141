"""Statistics for each compressor input over seven-day windows that slide by one day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.pooling import (
    PARTIAL_STATS_SCHEMA,
    partial_stats_aggs,
    pooled_stats_aggs,
)
from millrace.plans.compressor.features import INPUT_NAMES_SQL, WEEK
from millrace.plans.compressor.readings import pack_inputs
from millrace.session import (
    SHUFFLE_PARTITIONS_KEY,
    get_shuffle_partitions,
    using_settings,
)
from millrace.sources.incremental import IncrementalTable
from millrace.sources.scratch import materialize
from millrace.streaming.runner import (
    DEFAULT_OPTIONS,
    StreamOptions,
    distinct_readings,
    start_batches,
)

_WINDOW_KEY_SCHEMA = {"compressor_id": "bigint", "first_day": "date", "slot": "int"}
_WINDOW_DAYS = WEEK.span.days

# A task holds all its groups in memory, so task count scales with the data, not the stream's fixed partition count.
_GROUPS_PER_TASK = 250_000
_READINGS_PER_TASK = 50_000


def _aggregate_by_window(partial_stats: DataFrame) -> DataFrame:
    return partial_stats.groupBy(*_WINDOW_KEY_SCHEMA).agg(
        expr("sum(readings) AS readings"), *pooled_stats_aggs()
    )


def _merge_segments(stored: DataFrame) -> DataFrame:
    """Merge segments into one row per window. Windows are unique per segment, so map-side aggregation is skipped."""
    num_partitions = max(
        get_shuffle_partitions(stored.sparkSession),
        math.ceil(stored.count() / _GROUPS_PER_TASK),
    )
    return _aggregate_by_window(stored.repartition(num_partitions, *_WINDOW_KEY_SCHEMA))


def _window_table(spark: SparkSession, output: str) -> IncrementalTable:
    schema = {**_WINDOW_KEY_SCHEMA, "readings": "bigint", **PARTIAL_STATS_SCHEMA}
    return IncrementalTable(spark, f"{output}/windows", schema, merge=_merge_segments)


def _estimate_task_count(readings: DataFrame) -> int:
    """Estimate how many tasks a batch needs from its number of readings and distinct windows."""
    exploded_df = readings.selectExpr(
        "compressor_id", "day", f"explode(sequence(0, {_WINDOW_DAYS - 1})) AS days_back"
    )
    num_readings, num_windows = exploded_df.selectExpr(
        "count_if(days_back = 0)",
        "approx_count_distinct(xxhash64(compressor_id, date_sub(day, days_back)))",
    ).first()
    required_tasks = max(
        num_readings / _READINGS_PER_TASK, num_windows * WEEK.inputs / _GROUPS_PER_TASK
    )
    return max(get_shuffle_partitions(readings.sparkSession), math.ceil(required_tasks))


def _compute_window_deltas(readings: DataFrame) -> DataFrame:
    """Compute each window's delta. Readings are pre-aggregated by day, so only daily aggregates are exploded.

    Range partitioning co-locates a compressor's readings for a day while spreading skewed days over several tasks.
    """
    return _aggregate_by_window(
        readings.repartitionByRange("compressor_id", "day", "leitura_id")
        .selectExpr("compressor_id", "day", "posexplode(input_values) AS (slot, value)")
        .groupBy("compressor_id", "day", "slot")
        .agg(expr("count(*) AS readings"), *partial_stats_aggs("value"))
        .repartition("compressor_id", "slot")
        .selectExpr("*", f"explode(sequence(0, {_WINDOW_DAYS - 1})) AS days_back")
        .selectExpr("*", "date_sub(day, days_back) AS first_day")
    )


def start_weekly_windows(
    spark: SparkSession,
    source: str,
    output: str,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Maintain a table of seven-day means and standard deviations per compressor.

    Late readings are always included, so windows are never finalized. Each batch is therefore upserted directly
    into the table; a streaming aggregation would also keep every window in its state store indefinitely.
    """
    table = _window_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_readings = materialize(batch_df)
        # The batch runs in the stream's cloned session, so this partition count does not affect other jobs.
        with using_settings(
            new_readings.sparkSession,
            {SHUFFLE_PARTITIONS_KEY: _estimate_task_count(new_readings)},
        ):
            table.add(batch_id, _compute_window_deltas(new_readings))

    readings = pack_inputs(distinct_readings(spark, source, options))
    dated_readings = readings.selectExpr(
        "leitura_id", "compressor_id", "date(horario_leitura) AS day", "input_values"
    )
    return start_batches(dated_readings, process_batch, table, output, options)


def read_weekly_windows(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored window statistics, one row per compressor, window and input."""
    stored = _window_table(spark, output).read()
    return stored.selectExpr(
        "compressor_id",
        "CAST(first_day AS timestamp_ntz) AS window_start",
        f"{INPUT_NAMES_SQL}[slot] AS input_name",
        f"CAST(date_add(first_day, {_WINDOW_DAYS}) AS timestamp_ntz) AS window_end",
        "readings",
        "mean AS media_7dias",
        "if(size > 1, sqrt(spread / (size - 1)), NULL) AS std_7dias",
    )
