"""Read and load the four operational tables with their declared schemas and primary keys."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.columns import conform_to_schema
from millrace.operators.keys import UniqueKey, validate_keys
from millrace.session import run_together
from millrace.sources.schemas import TABLE_SCHEMAS, first_column
from millrace.sources.tables import read_parquet, read_table, table_path
from millrace.sources.warehouse import Warehouse

TABLE_NAMES = ("oltp_clientes", "oltp_produtos", "oltp_pedidos", "oltp_itens_pedido")


class OperationalTables(NamedTuple):
    """The operational tables, in `TABLE_NAMES` order. Foreign keys may be null or orphaned."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return dict(zip(TABLE_NAMES, self))

    def primary_keys(self) -> list[UniqueKey]:
        return [
            UniqueKey(name, first_column(TABLE_SCHEMAS[name]), df)
            for name, df in self.by_name().items()
        ]


def operational_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Return the `operational` warehouse under `location`."""
    return Warehouse(
        spark,
        location,
        "operational",
        {name: TABLE_SCHEMAS[name] for name in TABLE_NAMES},
    )


def read_operational(spark: SparkSession, source: str) -> OperationalTables:
    """Read the operational tables, assuming their types and keys are already valid."""
    return OperationalTables(*(read_table(spark, source, name) for name in TABLE_NAMES))


def read_validated(spark: SparkSession, source: str) -> OperationalTables:
    """Read the tables, raising if a value does not fit its declared type or a primary key is null or duplicated."""

    def read_with_schema(name: str) -> DataFrame:
        return conform_to_schema(
            read_parquet(spark, table_path(source, name)), TABLE_SCHEMAS[name], name
        )

    tables = OperationalTables(
        *run_together(spark, *(partial(read_with_schema, name) for name in TABLE_NAMES))
    )
    validate_keys(*tables.primary_keys())
    return tables


def run_typed_load(
    spark: SparkSession, source: str, warehouse: str
) -> OperationalTables:
    """Validate the four operational tables, then create or replace them in the `operational` warehouse."""
    tables = read_validated(spark, source).by_name()
    target = operational_warehouse(spark, warehouse)
    return OperationalTables(
        *run_together(
            spark, *(partial(target.replace, *table) for table in tables.items())
        )
    )
