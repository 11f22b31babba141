"""Run SQL on stored warehouses from any session, with or without a persistent metastore."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.errors import SourceError
from millrace.plans.retail.operational import operational_warehouse
from millrace.plans.retail.star import retail_warehouse
from millrace.plans.shipping.star import shipping_warehouse
from millrace.sources.tables import write_table


def attach_warehouses(spark: SparkSession, location: str) -> list[str]:
    """Register all tables under `location` in the session catalog and return their qualified names."""
    warehouses = (
        factory(spark, location)
        for factory in (operational_warehouse, retail_warehouse, shipping_warehouse)
    )
    stored_tables = [
        (warehouse, table)
        for warehouse in warehouses
        for table in warehouse.stored_tables()
    ]
    if not stored_tables:
        raise SourceError(f"there is no warehouse under {location}")
    for warehouse, table in stored_tables:
        warehouse.register(table)
    return [f"{warehouse.name}.{table}" for warehouse, table in stored_tables]


def run_warehouse_sql(
    spark: SparkSession, warehouse: str, statement: str, output: str | None = None
) -> DataFrame:
    """Run a SQL statement on the warehouse tables, using qualified names such as `shipping.fato_envios`.

    If `output` is given, write the full result there as Parquet.
    """
    attach_warehouses(spark, warehouse)
    result = spark.sql(statement)
    return write_table(result, output) if output else result
