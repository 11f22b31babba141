"""The shipping warehouse job: ingest and clean both exports, load the star schema and write the reports."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.errors import stage
from millrace.plans.shipping.cleaning import (
    USD_TO_BRL,
    impute_freight,
    require_unique_customers,
    deduplicate_shipments,
)
from millrace.plans.shipping.ingest import ingest_customers, ingest_shipments
from millrace.plans.shipping.reports import write_reports
from millrace.plans.shipping.star import load_star, shipping_warehouse
from millrace.session import run_together
from millrace.sources.scratch import create_scratch_folder, scratch_scope
from millrace.sources.text_records import pin_file_splits
from millrace.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ShippingRun:
    """Row counts for a single job run."""

    shipments_read: int
    customers_read: int
    shipments_transformed: int


@scratch_scope()
def rebuild_star(
    warehouse: Warehouse,
    raw: DataFrame,
    crm: DataFrame,
    exchange_rate: float = USD_TO_BRL,
) -> int:
    """Clean the raw tables, rebuild the star schema and return the number of distinct shipments.

    Nothing is written to the warehouse unless the entire transform stage succeeds.
    """
    with stage("transform"):
        require_unique_customers(crm)
        shipments = impute_freight(deduplicate_shipments(raw), exchange_rate)
        transformed_count = shipments.count()
        logger.info("transformed %d shipments", transformed_count)
    with stage("load"):
        load_star(warehouse, shipments, crm)
    return transformed_count


@scratch_scope()
def run_shipping_warehouse(
    spark: SparkSession,
    shipments_csv: str,
    customers_json: str,
    warehouse: str,
    exchange_rate: float = USD_TO_BRL,
    number_lines: bool = False,
) -> ShippingRun:
    """Rebuild the shipping star schema and its two reports from the shipment CSV and the CRM JSON.

    Every table depends only on the sources, so reruns are idempotent, even after an interrupted run.
    Set `number_lines` for a CSV export that lacks the `linha` and `lote` columns.
    """
    with stage("read"), pin_file_splits(spark):
        landing_dir = create_scratch_folder(spark, "landing")
        shipments, customers = run_together(
            spark,
            lambda: ingest_shipments(
                spark, shipments_csv, f"{landing_dir}/shipments", number_lines
            ),
            lambda: ingest_customers(spark, customers_json, f"{landing_dir}/customers"),
        )
    target = shipping_warehouse(spark, warehouse)
    transformed_count = rebuild_star(
        target, shipments.rows, customers.rows, exchange_rate
    )
    with stage("report"):
        write_reports(target)
    return ShippingRun(shipments.row_count, customers.row_count, transformed_count)
