"""Helpers to build small test inputs and compare results."""

from __future__ import annotations

import io
from collections.abc import Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from millrace.sources.tables import create_small_dataframe


def make_df(spark: SparkSession, rows: Sequence[Sequence], **schema: str) -> DataFrame:
    """Create a DataFrame from tuples, with the schema given as name="type" keyword arguments."""
    return create_small_dataframe(spark, rows, schema)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet file in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return pa.table(connection.sql(sql))


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_table(
    actual: DataFrame | pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.schema.names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls of {name}"
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=tolerance,
                err_msg=name,
            )
        elif not left.equals(right):
            mismatches = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{name} differs in {len(mismatches)} rows, such as {mismatches[:3]}"
            )


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC from its definition by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0][None, :])
    return float((signs.mean() + 1) / 2)


def best_single_auc(labels: Sequence[int], features: np.ndarray) -> float:
    """Return the highest ROC AUC of any single feature, ranked ascending or descending."""
    return max(0.5 + abs(pairwise_auc(labels, column) - 0.5) for column in features.T)


def by_name(value: object) -> str:
    """Return a pytest parameter ID: the query function's name, or "sql" for a SQL string."""
    return getattr(value, "__name__", "sql")
