"""Monthly time series: gap filling, differencing and drift estimation.

Every function expects one row per series and month, with the first day of the month in `data_mes`. This
pre-aggregation bounds the size of each series by the number of months, regardless of the raw row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
)

from millrace.functions.dates import calendar_months_between


def latest_month(monthly: DataFrame) -> Column:
    """Return the latest month across all series as a scalar subquery."""
    return monthly.agg(F.max("data_mes")).scalar()


def fill_gaps(
    monthly: DataFrame, key: str, measures: Sequence[str], until: Column | None = None
) -> DataFrame:
    """Add the missing months to each series, with measures set to 0 and `gap` set to true.

    Each series runs from its own first month to its own last month, or to `until` if given.
    """
    next_observed_month = lead("data_mes").over(
        Window.partitionBy(key).orderBy("data_mes")
    )
    end_exclusive = add_months(col("data_mes") if until is None else until, 1)
    return (
        monthly.withColumn("_next", next_observed_month)
        .withColumn("_next", coalesce("_next", end_exclusive))
        .withColumn(
            "_ahead",
            explode(sequence(lit(0), calendar_months_between("data_mes", "_next") - 1)),
        )
        .selectExpr(
            key,
            "add_months(data_mes, _ahead) AS data_mes",
            *(f"if(_ahead = 0, {measure}, 0) AS {measure}" for measure in measures),
            "_ahead > 0 AS gap",
        )
    )


def with_monthly_change(filled: DataFrame, key: str, value_col: str) -> DataFrame:
    """Add the month-over-month `change` to gap-filled series. It is null for the first month."""
    previous_value = lag(value_col).over(Window.partitionBy(key).orderBy("data_mes"))
    return filled.withColumn("change", col(value_col) - previous_value)


def estimate_drift(
    monthly: DataFrame, key: str, value_col: str, until: Column | None = None
) -> DataFrame:
    """Return `first_month`, `last_month`, `month_count`, `last_level` and `drift` for each series.

    Drift is the mean month-over-month change, treating missing months as 0, and is null for a single month.
    The changes form a telescoping sum, so only the endpoints matter and gap filling is unnecessary.
    See `fill_gaps` for `until`.
    """
    endpoints = monthly.groupBy(key).agg(
        expr("min(data_mes) AS first_month"),
        expr("max(data_mes) AS _final_month"),
        expr(f"double(min_by({value_col}, data_mes)) AS _first_level"),
        expr(f"double(max_by({value_col}, data_mes)) AS _final_level"),
    )
    return (
        endpoints.withColumn(
            "last_month", col("_final_month") if until is None else until
        )
        .withColumns(
            {
                "month_count": calendar_months_between("first_month", "last_month") + 1,
                "last_level": expr("if(_final_month = last_month, _final_level, 0D)"),
            }
        )
        .selectExpr(
            key,
            "first_month",
            "last_month",
            "month_count",
            "last_level",
            "try_divide(last_level - _first_level, month_count - 1) AS drift",
        )
    )
