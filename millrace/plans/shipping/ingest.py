"""Ingest the shipment and CRM exports into typed landing tables so the raw files are parsed only once."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    replace,
    substring_index,
    url_decode,
)

from millrace.errors import SourceError, explained
from millrace.functions.numbers import finite_or_null
from millrace.operators.joins import join_dimension
from millrace.operators.numbering import with_sequential_key
from millrace.plans.shipping.cleaning import keep_first, standardize_shipments
from millrace.sources.csv_files import read_csv
from millrace.sources.json_files import read_json_arrays
from millrace.sources.schemas import TABLE_SCHEMAS
from millrace.sources.scratch import materialize, scratch_scope
from millrace.sources.tables import write_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """A landing table and its row count."""

    rows: DataFrame
    row_count: int


def _write_landing_table(df: DataFrame, source: str, target: str) -> IngestResult:
    landing_df = write_table(df, target)
    result = IngestResult(landing_df, landing_df.count())
    logger.info("read %d rows from %s", result.row_count, source)
    return result


def _read_with_line_numbers(spark: SparkSession, source: str) -> DataFrame:
    """Read an export that lacks `linha` and `lote`, numbering records by `source_file`, then position in the file."""
    schema = {
        name: dtype
        for name, dtype in TABLE_SCHEMAS["envios_brutos"].items()
        if name not in ("linha", "lote")
    }
    file_name = url_decode(
        replace(substring_index("origin.file", "/", -1), lit("+"), lit("%2B"))
    )
    records = read_csv(spark, source, schema, origin="origin").withColumn(
        "source_file", file_name
    )
    return with_sequential_key(records, "linha", ["source_file", "origin"])


@scratch_scope()
def ingest_shipments(
    spark: SparkSession, source: str, target: str, number_lines: bool = False
) -> IngestResult:
    """Ingest the shipment CSV files at `source` into a table. Only empty fields and non-finite freight become null.

    With `number_lines`, `linha` and `lote` are not required: the files are treated as one batch, with rows numbered
    by file name, then position in the file. An invalid source leaves any existing table unchanged.
    """
    with explained(f"cannot read shipments from {source}", SourceError):
        if number_lines:
            df = (
                _read_with_line_numbers(spark, source)
                .withColumn("lote", lit(1))
                .select(*TABLE_SCHEMAS["envios_brutos"])
            )
        else:
            df = read_csv(spark, source, TABLE_SCHEMAS["envios_brutos"])
        return _write_landing_table(
            df.withColumn("valor_frete_usd", finite_or_null("valor_frete_usd")),
            source,
            target,
        )


@scratch_scope()
def ingest_unnumbered_shipments(
    spark: SparkSession, source: str, target: str
) -> IngestResult:
    """Ingest a five-column shipment export, adding each record's line number, source file, position and `kept` flag.

    Records are numbered by file name, then position in the file. `kept` marks the first record for each
    standardized shipment ID. An invalid source leaves any existing table unchanged.
    """
    with explained(f"cannot read shipments from {source}", SourceError):
        numbered_df = _read_with_line_numbers(spark, source).withColumn(
            "origin", col("origin.file")
        )
        file_starts = materialize(
            numbered_df.groupBy("origin").agg(F.min("linha").alias("first_of_file"))
        )
        first_rows = keep_first(standardize_shipments(numbered_df)).selectExpr(
            "linha", "true AS is_first"
        )
        joined_df = join_dimension(
            numbered_df, file_starts, "origin", spread_by="linha"
        ).join(first_rows, "linha", "left")
        output_df = joined_df.select(
            "linha",
            "source_file",
            expr("linha - first_of_file + 1 AS position"),
            "id_transacao",
            "id_cliente",
            "data_envio",
            finite_or_null("valor_frete_usd").alias("valor_frete_usd"),
            "status_entrega",
            isnotnull("is_first").alias("kept"),
        )
        return _write_landing_table(output_df, source, target)


@scratch_scope()
def ingest_customers(spark: SparkSession, source: str, target: str) -> IngestResult:
    """Ingest the CRM JSON arrays at `source` as is. An invalid source leaves any existing table unchanged."""
    with explained(f"cannot read customers from {source}", SourceError):
        return _write_landing_table(
            read_json_arrays(spark, source, TABLE_SCHEMAS["clientes_crm"]),
            source,
            target,
        )
