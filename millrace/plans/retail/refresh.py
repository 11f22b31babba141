"""Incremental refresh of the retail star schema by monthly partition."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last_day, lit

from millrace.errors import JobError, stage
from millrace.plans.retail.operational import OperationalTables, read_validated
from millrace.plans.retail.star import (
    FACT_TABLE,
    customer_dimension,
    product_dimension,
    retail_warehouse,
    build_sales_fact,
    build_time_dimension,
)
from millrace.session import run_together
from millrace.sources.scratch import materialize, scratch_scope
from millrace.sources.warehouse import Warehouse


def _next_surrogate_key(df: DataFrame, key_column: str) -> int:
    return (df.agg(F.max(key_column)).first()[0] or 0) + 1


def _order_month_filter(month: int) -> Column:
    """Build a date range filter for the month. Unlike a function of the date, a range allows predicate pushdown."""
    try:
        first_day = lit(date(*divmod(month, 100), 1).isoformat()).cast("date")
    except ValueError as error:
        raise JobError(f"{month} is not a month written as yyyymm") from error
    return col("data_pedido").between(first_day, last_day(first_day))


def _append_dimension_rows(
    warehouse: Warehouse,
    entity: str,
    source: DataFrame,
    build_dimension: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Append source rows missing from the dimension, assigning surrogate keys after its current maximum."""
    dim_df = warehouse.read(f"dim_{entity}")
    new_rows = materialize(
        source.join(
            dim_df.selectExpr(f"nk_{entity} AS {entity}_id"),
            f"{entity}_id",
            "left_anti",
        )
    )
    if new_rows.isEmpty():
        return dim_df
    return warehouse.append(
        f"dim_{entity}",
        build_dimension(new_rows, _next_surrogate_key(dim_df, f"sk_{entity}")),
    )


def _append_missing_dates(warehouse: Warehouse, orders: DataFrame) -> None:
    new_dates = materialize(
        build_time_dimension(orders).subtract(warehouse.read("dim_tempo"))
    )
    if not new_dates.isEmpty():
        warehouse.append("dim_tempo", new_dates)


@scratch_scope()
def refresh_months(
    warehouse: Warehouse, tables: OperationalTables, months: list[int]
) -> DataFrame:
    """Overwrite the fact partitions for the given months (yyyymm) and return the stored fact table.

    Other partitions are untouched, and dimensions are append-only. Surrogate keys for the new fact rows
    start after the maximum key in the other partitions, so the refresh is idempotent.
    """
    if not months:
        return warehouse.read(FACT_TABLE)
    in_scope = tables._replace(
        orders=tables.orders.filter(reduce(or_, map(_order_month_filter, months)))
    )
    customers, products, first_key, _ = run_together(
        warehouse.spark,
        lambda: _append_dimension_rows(
            warehouse, "cliente", tables.customers, customer_dimension
        ),
        lambda: _append_dimension_rows(
            warehouse, "produto", tables.products, product_dimension
        ),
        lambda: _next_surrogate_key(
            warehouse.read(FACT_TABLE).filter(~col("ano_mes").isin(months)), "sk_venda"
        ),
        lambda: _append_missing_dates(warehouse, tables.orders),
    )
    return warehouse.replace_partitions(
        FACT_TABLE, build_sales_fact(in_scope, customers, products, first_key), months
    )


def run_monthly_refresh(
    spark: SparkSession, source: str, warehouse: str, months: list[int]
) -> DataFrame:
    """Refresh the given months (yyyymm) of the sales fact table from the operational tables."""
    with stage("read"):
        tables = read_validated(spark, source)
    with stage("load"):
        return refresh_months(retail_warehouse(spark, warehouse), tables, months)
