"""Reports that do not require a model. Each takes raw readings and deduplicates them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, to_date

from millrace.functions.numbers import count_missing
from millrace.functions.pooling import partial_stats_aggs, pooled_stats_aggs
from millrace.plans.compressor.readings import (
    LABEL,
    branch,
    displayed_pressure,
    each_once,
    is_late,
    is_running,
    newest,
    pack_inputs,
)
from millrace.sources.schemas import COMPRESSOR_INPUTS, COMPRESSOR_SENSORS


def select_history_columns(readings: DataFrame) -> DataFrame:
    """Select the columns shown in the recent history report."""
    return readings.select(
        "compressor_id",
        "leitura_id",
        "horario_leitura",
        "status_operacao",
        displayed_pressure(),
    )


def latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest readings for each compressor."""
    return newest(select_history_columns(readings).distinct())


def daily_routing(readings: DataFrame) -> DataFrame:
    """Count readings routed to each model, plus incomplete and late readings, per compressor and day.

    Flags are computed first so that deduplication runs on the flags instead of all input columns.
    """
    flags = {
        "running": is_running(),
        "stopped": ~is_running(),
        "no_status": isnull("status_operacao"),
        "incomplete": count_missing(COMPRESSOR_INPUTS) > 0,
        "late": is_late(),
    }
    return (
        readings.withColumns(flags)
        .selectExpr(
            "leitura_id",
            "compressor_id",
            "date(horario_leitura) AS reading_date",
            *flags,
        )
        .distinct()
        .groupBy("compressor_id", "reading_date")
        .agg(
            expr("count(*) AS readings"),
            *(expr(f"count_if({flag}) AS {flag}") for flag in flags),
        )
    )


def sensor_drift(readings: DataFrame) -> DataFrame:
    """Compute the daily mean and its `shift` from the training mean, per branch, day and sensor.

    The shift is measured in standard deviations of the training data (the labelled readings). A single
    aggregation computes daily statistics for all readings and for the labelled subset. Training statistics
    are then pooled across days by combining the within-day and between-day variance.
    """
    packed = pack_inputs(readings, COMPRESSOR_SENSORS).withColumns(
        {"branch": branch(), "reading_date": to_date("horario_leitura")}
    )
    daily_stats = (
        each_once(packed)
        .selectExpr(
            "branch", "reading_date", LABEL, "posexplode(input_values) AS (slot, value)"
        )
        .filter("value IS NOT NULL")
        .selectExpr("*", f"if({LABEL} IN (0, 1), value, NULL) AS train_value")
        .groupBy("branch", "reading_date", "slot")
        .agg(
            expr("count(*) AS value_count"),
            expr("avg(value) AS day_mean"),
            expr("min(train_value) AS lowest"),
            expr("max(train_value) AS highest"),
            *partial_stats_aggs("train_value"),
        )
    )
    sensor_window = "OVER (PARTITION BY branch, slot)"
    is_constant = expr(
        f"min(lowest) {sensor_window} = max(highest) {sensor_window} AS constant"
    )
    return (
        daily_stats.select(
            "branch",
            "reading_date",
            "slot",
            "value_count",
            "day_mean",
            is_constant,
            *pooled_stats_aggs(sensor_window),
        )
        .selectExpr(
            "*", "if(constant, 0D, sqrt(spread / nullif(size, 0))) AS train_std"
        )
        .selectExpr(
            "branch",
            "reading_date",
            f"array{COMPRESSOR_SENSORS}[slot] AS sensor",
            "value_count",
            "day_mean",
            "mean AS train_mean",
            "train_std",
            "(day_mean - mean) / if(train_std = 0, 1D, train_std) AS shift",
        )
    )
