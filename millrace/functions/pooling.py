"""Partial aggregates for means and standard deviations that can be merged without rescanning the data.

A *partial aggregate* is a row with the count (`size`) of a set of values, their `mean`, and their sum of
squared deviations from that mean (`spread`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

PARTIAL_STATS_SCHEMA = {"size": "bigint", "mean": "double", "spread": "double"}


def partial_stats_aggs(value_expr: str) -> list[Column]:
    """Return expressions that compute a partial aggregate over the non-null values of a SQL expression."""
    return [
        expr(f"count({value_expr}) AS size"),
        expr(f"avg({value_expr}) AS mean"),
        expr(f"var_pop({value_expr}) * count({value_expr}) AS spread"),
    ]


def pooled_stats_aggs(window: str = "") -> list[Column]:
    """Return expressions that merge partial aggregates. Pass an OVER clause as `window` to get window functions.

    The between-group sum of squares uses covariances, which Spark centres incrementally. Subtracting sums of
    squares would cause catastrophic cancellation on large, low-variance values such as hour meter readings.
    """
    mean = f"try_divide(sum(size * mean) {window}, sum(size) {window})"
    between_group_term = f"covar_pop(size * mean, mean) {window} - {mean} * covar_pop(size, mean) {window}"
    return [
        expr(f"sum(size) {window} AS size"),
        expr(f"{mean} AS mean"),
        expr(
            f"sum(spread) {window} + count(mean) {window} * greatest({between_group_term}, 0D) AS spread"
        ),
    ]
