"""Retail queries over a directory containing the four `oltp_` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.columns import profile_columns
from millrace.operators.rows import union_all
from millrace.plans.retail import audits, reports, star
from millrace.plans.retail.job import run_retail_star
from millrace.plans.retail.operational import read_operational, run_typed_load
from millrace.sources.scratch import create_scratch_folder
from millrace.sources.tables import read_table

_MEASURES = ("quantidade", "receita", "preco_unitario")


def retail_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the operational tables, enforcing their declared types and keys, and profile every loaded column."""
    loaded_tables = run_typed_load(
        spark, data_dir, create_scratch_folder(spark, "retail")
    )
    return union_all(
        profile_columns(df, name) for name, df in loaded_tables.by_name().items()
    ).drop("total")


def retail_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with surrogate keys 1..n."""
    return star.customer_dimension(read_table(spark, data_dir, "oltp_clientes"))


def retail_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with surrogate keys 1..n."""
    return star.product_dimension(read_table(spark, data_dir, "oltp_produtos"))


def retail_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from order dates, including month names."""
    return star.build_time_dimension(read_table(spark, data_dir, "oltp_pedidos"))


def retail_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the star schema job and return the fact table with natural keys looked up in the stored dimensions."""
    scratch_dir = create_scratch_folder(spark, "retail")
    run_retail_star(
        spark, data_dir, f"{scratch_dir}/warehouse", f"{scratch_dir}/export"
    )
    return star.read_fact_with_natural_keys(
        star.retail_warehouse(spark, f"{scratch_dir}/warehouse")
    )


def retail_star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and export the star schema, then read the export back and profile every column."""
    scratch_dir = create_scratch_folder(spark, "retail")
    exported_tables = run_retail_star(
        spark, data_dir, f"{scratch_dir}/warehouse", f"{scratch_dir}/export"
    )
    return union_all(
        profile_columns(df, name, _MEASURES) for name, df in exported_tables.items()
    ).drop("data_type")


def retail_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product category's revenue and revenue share by month and customer state."""
    return reports.compute_revenue_share(
        star.join_order_items(read_operational(spark, data_dir))
    )


def retail_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order items excluded from the fact table by a missing order, product, customer or date."""
    return audits.find_orphan_items(read_operational(spark, data_dir))


def product_monthly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series of units and revenue for every product sold."""
    return reports.compute_monthly_units(
        star.join_order_items(read_operational(spark, data_dir))
    )


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve months of unit demand per product, in three scenarios with an uncertainty band."""
    return reports.forecast_demand(
        star.join_order_items(read_operational(spark, data_dir))
    )
