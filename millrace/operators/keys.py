"""Uniqueness and not-null checks for key columns, since Spark does not enforce primary keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from millrace.errors import KeyViolation
from millrace.operators.rows import union_all
from millrace.sources.scratch import materialize
from millrace.sources.tables import create_small_dataframe

_KEY_NAME_SCHEMA = {"table_name": "string", "column_name": "string"}


@dataclass(frozen=True)
class UniqueKey:
    """A column of `rows` that is expected to be non-null and unique. `table` identifies it in reports."""

    table: str
    column: str
    rows: DataFrame


@dataclass(frozen=True)
class KeyReport:
    """Key check results: one `summary` row per checked key, and one `repeated` row per duplicated value."""

    summary: DataFrame
    repeated: DataFrame

    def raise_on_violation(self) -> None:
        """Raise `KeyViolation` with the table and column names if any key fails its check."""
        _raise_on_violation(self.summary)


def _count_key_occurrences(key: UniqueKey) -> DataFrame:
    """Return one row per key value with its `row_count`. `key_value` is populated only for duplicates."""
    return (
        key.rows.groupBy(col(key.column).alias("value"))
        .agg(expr("count(*) AS row_count"))
        .selectExpr(
            f"'{key.table}' AS table_name",
            f"'{key.column}' AS column_name",
            "value IS NOT NULL AS filled",
            "if(row_count > 1, string(value), NULL) AS key_value",
            "row_count",
            "1L AS key_count",
        )
    )


def _summarize(key_counts: DataFrame) -> DataFrame:
    return (
        key_counts.groupBy(*_KEY_NAME_SCHEMA)
        .agg(
            expr("coalesce(sum(row_count * key_count), 0) AS row_count"),
            expr("sum(if(NOT filled, row_count, 0)) AS null_keys"),
            expr("sum(if(filled, key_count, 0)) AS distinct_keys"),
            expr("count(key_value) AS repeated_keys"),
            expr("max(if(filled, row_count, 0)) AS max_rows_per_key"),
        )
        .selectExpr("*", "null_keys = 0 AND repeated_keys = 0 AS passes")
    )


def _raise_on_violation(summary: DataFrame) -> None:
    violations = [
        f"{row.table_name}.{row.column_name} is not a key "
        f"(null keys: {row.null_keys}, repeated keys: {row.repeated_keys})"
        for row in summary.filter("NOT passes").collect()
    ]
    if violations:
        raise KeyViolation("; ".join(sorted(violations)))


def validate_keys(*keys: UniqueKey) -> None:
    """Raise `KeyViolation` with the table and column names if any key has null or duplicate values."""
    _raise_on_violation(_summarize(union_all(map(_count_key_occurrences, keys))))


def check_keys(keys: Sequence[UniqueKey]) -> KeyReport:
    """Compute exact null, distinct and duplicate counts for each key, in one pass over each table."""
    # Values that occur once, usually the vast majority, are aggregated into one materialized row per key column.
    key_counts = materialize(
        union_all(map(_count_key_occurrences, keys))
        .groupBy(*_KEY_NAME_SCHEMA, "filled", "key_value", "row_count")
        .agg(expr("sum(key_count) AS key_count"))
    )
    key_names = create_small_dataframe(
        key_counts.sparkSession,
        [(key.table, key.column) for key in keys],
        _KEY_NAME_SCHEMA,
    )
    summary = _summarize(key_counts.unionByName(key_names, allowMissingColumns=True))
    return KeyReport(
        summary,
        key_counts.filter("key_value IS NOT NULL").select(
            *_KEY_NAME_SCHEMA, "key_value", "row_count"
        ),
    )
