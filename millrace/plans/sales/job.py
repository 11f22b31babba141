"""The sales forecast job: build a monthly history, three scenarios and a formatted projection from sales postings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull

from millrace.functions.dates import month_start, format_month
from millrace.functions.numbers import all_finite, format_with_thousands_dots
from millrace.operators.forecast import DEFAULT_ASSUMPTIONS, forecast_series
from millrace.operators.series import estimate_drift, fill_gaps, with_monthly_change
from millrace.sources.schemas import TABLE_SCHEMAS
from millrace.sources.tables import read_parquet, write_table

SERIES_COLUMN = "serie_id"
VALUE_COLUMN = "vendas"
SHOCK_SEED = 7323


def aggregate_monthly_sales(postings: DataFrame) -> DataFrame:
    """Sum units by series and month, including duplicates and amendments.

    Postings with a null date, or a null or non-finite value, are ignored.
    """
    return (
        postings.filter(isnotnull("data_mes") & all_finite([VALUE_COLUMN]))
        .groupBy(SERIES_COLUMN, month_start("data_mes").alias("data_mes"))
        .agg(F.sum(VALUE_COLUMN).alias(VALUE_COLUMN))
    )


def build_monthly_history(postings: DataFrame) -> DataFrame:
    """Build gap-filled monthly series with their month-over-month change."""
    return with_monthly_change(
        fill_gaps(aggregate_monthly_sales(postings), SERIES_COLUMN, [VALUE_COLUMN]),
        SERIES_COLUMN,
        VALUE_COLUMN,
    )


def format_projection(forecast: DataFrame) -> DataFrame:
    """Format the base scenario as whole units with month labels, sorted by series and month.

    Values are rounded to six decimals before truncation, so a floating-point result like 99.9999999999 becomes 100.
    """
    return (
        forecast.select(
            SERIES_COLUMN,
            "step",
            format_month("data_mes", "MM/yyyy").alias("month_label"),
            expr("try_cast(round(base, 6) AS bigint) AS units"),
        )
        .orderBy(SERIES_COLUMN, "step")
        .withColumn("units_text", format_with_thousands_dots(col("units")))
    )


def run_sales_forecast(
    spark: SparkSession,
    postings: str,
    output: str,
    horizon: int = DEFAULT_ASSUMPTIONS.horizon,
    seed: int = SHOCK_SEED,
) -> DataFrame:
    """Forecast every sales series with random shocks and write the `history`, `forecast` and `report` tables.

    Each shock depends only on the seed, series and step, so reruns are deterministic.
    """
    history = build_monthly_history(
        read_parquet(spark, postings, TABLE_SCHEMAS["vendas_mensais"])
    )
    trends = estimate_drift(
        write_table(history, f"{output}/history"), SERIES_COLUMN, VALUE_COLUMN
    )
    scenarios = forecast_series(
        trends,
        SERIES_COLUMN,
        replace(DEFAULT_ASSUMPTIONS, horizon=horizon),
        shock_seed=seed,
    )
    forecast = write_table(scenarios, f"{output}/forecast")
    write_table(format_projection(forecast), f"{output}/report")
    return forecast
