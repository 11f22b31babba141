"""Read Parquet tables with their declared schemas and write job outputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from millrace.errors import SourceError, explained
from millrace.session import run_together
from millrace.sources.schemas import TABLE_SCHEMAS, Schema, to_ddl


def table_path(folder: str, name: str) -> str:
    """Return the path of a source table in a data folder."""
    return f"{folder}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read a Parquet file or folder. If a schema is given, columns missing from the files are read as null."""
    with explained(f"cannot read {path}", SourceError):
        return (spark.read.schema(to_ddl(schema)) if schema else spark.read).parquet(
            path
        )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the declared source tables from a data folder."""
    return read_parquet(spark, table_path(folder, name), TABLE_SCHEMAS[name])


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Create or overwrite a Parquet table and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(folder: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Concurrently create or overwrite one Parquet table per entry under `folder`."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_together(spark, *writes)))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few local rows. Uses Arrow to avoid starting a Python worker."""
    columns = {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema)).coalesce(1)
