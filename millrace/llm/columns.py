"""Column expressions for documents, and helpers that avoid name collisions between input and temporary columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    regexp_count,
    struct,
    transform,
    xxhash64,
)

WHITE_SPACE = " \t\n\v\f\r"

_COLUMN_PREFIX = "boxed_"


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col_name, lit(""))


def word_count() -> Column:
    """Count the words in a document, returning 0 for null text."""
    return regexp_count(text_or_empty(), lit(r"\S+")).cast("long")


def document_key() -> Column:
    """Build a join key that distinguishes documents even with null or duplicate ids. It sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row. Inlined in a lambda, it would run once per element."""
    return transform(array(value), body)[0]


def prefix_columns(input_df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Add `temp_cols` and prefix all input columns to avoid name collisions."""
    return input_df.select("*", *temp_cols.values()).toDF(
        *(_COLUMN_PREFIX + name for name in input_df.columns), *temp_cols
    )


def prefixed_col(col_name: str) -> Column:
    """Reference a column renamed by `prefix_columns`, given its original name."""
    return col(f"`{_COLUMN_PREFIX}{col_name.replace('`', '``')}`")


def restore_columns(
    prefixed_df: DataFrame, *names: str, **computed: Column
) -> DataFrame:
    """Undo `prefix_columns` and add the named and computed columns, replacing input columns with the same name."""
    input_names = [
        name.removeprefix(_COLUMN_PREFIX)
        for name in prefixed_df.columns
        if name.startswith(_COLUMN_PREFIX)
    ]
    named_cols = [
        *((name, prefixed_col(name)) for name in input_names),
        *((name, col(name)) for name in names),
        *computed.items(),
    ]
    output_names, columns = zip(
        *{name.lower(): (name, column) for name, column in named_cols}.values()
    )
    # Rename last: within a single select, a lambda could resolve a temporary column's name to an input column.
    return prefixed_df.select(*columns).toDF(*output_names)
