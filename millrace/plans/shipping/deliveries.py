"""Incremental upserts of export deliveries (batches) into a deduplicated shipment table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from millrace.errors import explained
from millrace.plans.shipping.cleaning import standardize_shipments
from millrace.sources.csv_files import read_csv
from millrace.sources.incremental import IncrementalTable
from millrace.sources.schemas import TABLE_SCHEMAS
from millrace.sources.scratch import scratch_scope

_SCHEMA = {
    "linha": "bigint",
    "lote": "int",
    "id_transacao": "string",
    "cliente_id": "bigint",
    "data_envio": "string",
    "valor_frete_usd": "double",
    "status_entrega": "string",
    "first_lote": "int",
    "times_seen": "bigint",
}


def _merge_shipment_versions(versions: DataFrame) -> DataFrame:
    first_row_expr = "min_by(struct(linha, lote, cliente_id, data_envio, valor_frete_usd, status_entrega), linha)"
    return (
        versions.groupBy("id_transacao")
        .agg(
            expr(f"{first_row_expr} AS earliest"),
            expr("min(first_lote) AS first_lote"),
            expr("sum(times_seen) AS times_seen"),
        )
        .select("id_transacao", "earliest.*", "first_lote", "times_seen")
    )


def shipment_table(spark: SparkSession, path: str) -> IncrementalTable:
    """Return the incremental table holding each shipment's earliest row, first batch number and occurrence count."""
    return IncrementalTable(spark, path, _SCHEMA, merge=_merge_shipment_versions)


def merge_delivery(table: IncrementalTable, delivery: int, raw: DataFrame) -> None:
    """Upsert one batch of raw shipments. Batches may arrive out of order, and replays are idempotent."""
    batch_df = standardize_shipments(raw).selectExpr(
        "*", "lote AS first_lote", "1L AS times_seen"
    )
    table.add(delivery, _merge_shipment_versions(batch_df))


@scratch_scope()
def run_delivery_merge(
    spark: SparkSession, source: str, table: str, delivery: int
) -> None:
    """Merge the CSV files of one numbered delivery into the stored shipment table."""
    with explained(f"cannot merge delivery {delivery} from {source}"):
        merge_delivery(
            shipment_table(spark, table),
            delivery,
            read_csv(spark, source, TABLE_SCHEMAS["envios_brutos"]),
        )
