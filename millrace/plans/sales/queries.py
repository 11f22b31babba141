"""Sales queries over a directory containing the `vendas_mensais` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.forecast import backtest, forecast_series
from millrace.operators.series import estimate_drift
from millrace.plans.sales.job import (
    VALUE_COLUMN,
    SERIES_COLUMN,
    build_monthly_history,
    aggregate_monthly_sales,
    format_projection,
    run_sales_forecast,
)
from millrace.sources.scratch import create_scratch_folder
from millrace.sources.tables import read_table, table_path, write_table


def sales_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gap-filled monthly history of each series with its month-over-month change."""
    return build_monthly_history(read_table(spark, data_dir, "vendas_mensais"))


def sales_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest level and the drift (mean monthly change) of each series."""
    return estimate_drift(
        aggregate_monthly_sales(read_table(spark, data_dir, "vendas_mensais")),
        SERIES_COLUMN,
        VALUE_COLUMN,
    )


def sales_scenario_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series without random shocks, in three scenarios with an uncertainty band."""
    return forecast_series(sales_drift(spark, data_dir), SERIES_COLUMN).drop(
        "last_level", "drift"
    )


def sales_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the base forecast, without shocks, as formatted whole units and return the stored report."""
    report = format_projection(sales_scenario_forecast(spark, data_dir))
    return write_table(report, f"{create_scratch_folder(spark, 'sales')}/report")


def sales_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the scenarios and the uncertainty band on the last twelve months of each series."""
    return backtest(sales_monthly_change(spark, data_dir), SERIES_COLUMN, VALUE_COLUMN)


def sales_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job end to end and return the stored scenarios, including random shocks."""
    return run_sales_forecast(
        spark,
        table_path(data_dir, "vendas_mensais"),
        create_scratch_folder(spark, "sales"),
    )
