"""Column-level checks: schema enforcement and data profiling."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from millrace.errors import SourceError
from millrace.sources.schemas import Schema


def _unsafe_cast_sql(name: str, source_type: str, target_type: str) -> str:
    """Build a SQL predicate that is true where a cast would fail, overflow, round or drop the time of day."""
    cast_sql = f"try_cast(`{name}` AS {target_type})"
    if source_type == "string":
        source_type = "timestamp_ntz" if target_type == "date" else "decimal(38,18)"
    lossless_sql = (
        f"try_cast({cast_sql} AS {source_type}) = try_cast(`{name}` AS {source_type})"
    )
    return f"`{name}` IS NOT NULL AND ({lossless_sql}) IS NOT TRUE"


def conform_to_schema(df: DataFrame, schema: Schema, table: str) -> DataFrame:
    """Select and cast the columns in `schema`; raise `SourceError` if one is missing or a cast would be lossy.

    Only columns whose type differs from the schema are scanned.
    """
    source_types = {name.lower(): data_type for name, data_type in df.dtypes}
    missing_cols = [name for name in schema if name not in source_types]
    if missing_cols:
        raise SourceError(f"{table} lacks the columns {', '.join(missing_cols)}")
    cols_to_cast = [name for name in schema if source_types[name] != schema[name]]
    if cols_to_cast:
        count_exprs = (
            f"count_if({_unsafe_cast_sql(name, source_types[name], schema[name])})"
            for name in cols_to_cast
        )
        for name, invalid_count in zip(
            cols_to_cast, df.selectExpr(*count_exprs).first()
        ):
            if invalid_count:
                raise SourceError(
                    f"{table}.{name} does not fit {schema[name]} in {invalid_count} rows"
                )
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def profile_columns(
    df: DataFrame, table: str, sum_cols: Collection[str] = ()
) -> DataFrame:
    """Return one row per column with its type and exact row, null and distinct counts, in a single scan.

    `total` is the exact sum for the columns in `sum_cols`, and null for the others.
    """

    def column_stats_sql(name: str, data_type: str) -> str:
        total = (
            f"sum(CAST(`{name}` AS decimal(28,2)))"
            if name in sum_cols
            else "CAST(NULL AS decimal(38,2))"
        )
        return (
            f"struct('{table}' AS table_name, '{name}' AS column_name, '{data_type}' AS data_type, "
            f"count(*) AS row_count, count(*) - count(`{name}`) AS null_count, "
            f"count(DISTINCT `{name}`) AS distinct_count, {total} AS total)"
        )

    stats_sql = ", ".join(
        column_stats_sql(name, data_type) for name, data_type in df.dtypes
    )
    return df.selectExpr(f"array({stats_sql}) AS figures").selectExpr("inline(figures)")
