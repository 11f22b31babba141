"""Row-level cleaning: text standardization, top-N per key and deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, row_number

from millrace.functions.text import standardize


def standardize_text_columns(rows: DataFrame) -> DataFrame:
    """Standardize every string column, leaving the others unchanged."""
    return rows.withColumns(
        {
            name: standardize(col(name))
            for name, data_type in rows.dtypes
            if data_type == "string"
        }
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, numbered from 1 in `position`. Null keys form one group.

    Spark applies the limit in every map task before the shuffle, so each task shuffles at most `n` rows
    for a hot key.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(f"position <= {n}")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key by `order_by`, with all of its columns."""
    return top_n_per_key(rows, keys, order_by, 1).drop("position")


def drop_local_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Partially deduplicate on `key` without a shuffle, keeping at least one row per key.

    In streaming, `dropDuplicates` has no map-side step and would send every duplicate of a row to one task.
    Only the keys pass through Python, which keeps the first occurrence in each Arrow batch of thousands of rows.
    """

    @arrow_udf("boolean")
    def is_first(key_values: pa.Array) -> pa.Array:
        mask = np.zeros(len(key_values), dtype=bool)
        mask[np.unique(key_values, return_index=True)[1]] = True
        return pa.array(mask)

    return rows.filter(is_first.asNondeterministic()(key))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
