"""Governance queries over a data directory containing the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.governance.key_check import run_key_check
from millrace.plans.governance.stars import describe_star_schema
from millrace.plans.retail import star as retail
from millrace.plans.retail.operational import read_validated
from millrace.plans.shipping import star as shipping
from millrace.plans.shipping.job import rebuild_star
from millrace.sources.scratch import create_scratch_folder
from millrace.sources.tables import read_table


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, distinct and duplicate counts for each candidate key, and whether it is a valid unique key."""
    return run_key_check(spark, data_dir, create_scratch_folder(spark, "keys"))


def warehouses_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build retail, shipping and retail again in a shared location and catalog, then summarize all eight tables.

    Both star schemas have a `dim_cliente` and a `dim_tempo`; the report shows that neither overwrites the other's.
    """
    location = create_scratch_folder(spark, "warehouses")
    operational = read_validated(spark, data_dir)
    retail.load_star(retail.retail_warehouse(spark, location), operational)
    rebuild_star(
        shipping.shipping_warehouse(spark, location),
        read_table(spark, data_dir, "envios_brutos"),
        read_table(spark, data_dir, "clientes_crm"),
    )
    retail.load_star(retail.retail_warehouse(spark, location), operational)
    return describe_star_schema(spark, "retail", retail.STAR_SCHEMAS).unionByName(
        describe_star_schema(spark, "shipping", shipping.STAR)
    )
