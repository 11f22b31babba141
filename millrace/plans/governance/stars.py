"""Integrity report for the star schemas in the catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.joins import join_dimension
from millrace.operators.rows import union_all
from millrace.sources.schemas import Schema, first_column


def _flag_orphan_facts(
    fact: DataFrame, fact_key: str, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    joined = fact
    for key, dimension in dimensions.items():
        dimension_keys = dimension.selectExpr(key, f"true AS has_{key}")
        joined = join_dimension(
            joined, dimension_keys, key, spread_by=fact_key, how="left", keys_from=fact
        )
    return joined.selectExpr(
        fact_key,
        f"{' OR '.join(f'has_{key} IS NULL' for key in dimensions)} AS dangling",
    )


def describe_star_schema(
    spark: SparkSession, warehouse: str, schemas: Mapping[str, Schema]
) -> DataFrame:
    """Report the row count, key statistics and orphan fact count for each catalog table in a star schema."""
    keys = {table: first_column(schema) for table, schema in schemas.items()}
    tables = {table: spark.table(f"{warehouse}.{table}") for table in schemas}
    dimensions = {
        keys[table]: df for table, df in tables.items() if table.startswith("dim_")
    }

    def describe_table(table: str) -> DataFrame:
        key = keys[table]
        if key in dimensions:
            flagged = tables[table].selectExpr(key, "false AS dangling")
        else:
            flagged = _flag_orphan_facts(tables[table], key, dimensions)
        return flagged.selectExpr(
            f"'{warehouse}' AS warehouse",
            f"'{table}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {key}) AS distinct_keys",
            f"bigint(min({key})) AS min_key",
            f"bigint(max({key})) AS max_key",
            "count_if(dangling) AS dangling_rows",
        )

    return union_all(map(describe_table, schemas))
