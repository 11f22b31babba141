"""Retail ETL job: validate the operational tables, rebuild the star schema and export it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.errors import stage
from millrace.plans.retail.export import export_star
from millrace.plans.retail.operational import read_validated
from millrace.plans.retail.star import load_star, retail_warehouse


def run_retail_star(
    spark: SparkSession, source: str, warehouse: str, export: str
) -> dict[str, DataFrame]:
    """Rebuild the retail star schema from the operational tables and export it as CSV.

    Nothing is written unless all data type and primary key checks pass. Keys are derived only from the data,
    so reruns are idempotent, even after an interrupted run. Returns the exported tables read back from CSV.
    """
    target_warehouse = retail_warehouse(spark, warehouse)
    with stage("read"):
        source_tables = read_validated(spark, source)
    with stage("load"):
        load_star(target_warehouse, source_tables)
    with stage("export"):
        return export_star(target_warehouse, export)
