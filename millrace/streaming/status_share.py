"""Incrementally update the monthly status report from a stream of raw shipments and the static CRM table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr, struct
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.dates import format_month
from millrace.plans.shipping.audits import IS_REJECTED, with_rejection_flags
from millrace.plans.shipping.cleaning import (
    keep_first,
    require_unique_customers,
    standardize_shipments,
    with_parsed_date,
)
from millrace.plans.shipping.reports import with_month_share
from millrace.sources.incremental import IncrementalTable
from millrace.sources.schemas import TABLE_SCHEMAS
from millrace.sources.scratch import materialize
from millrace.sources.tables import read_parquet
from millrace.streaming.runner import (
    DEFAULT_OPTIONS,
    StreamOptions,
    read_stream,
    start_batches,
)

_REPORT_KEY_SCHEMA = {"mes": "string", "status_entrega": "string"}
_LINE_SCHEMA = {
    "linha": "bigint",
    "cliente_id": "bigint",
    "data_envio": "string",
    "status_entrega": "string",
}


def status_report_table(spark: SparkSession, output: str) -> IncrementalTable:
    """Return the table that holds the report as of the latest batch."""
    return IncrementalTable(
        spark,
        f"{output}/report",
        {**_REPORT_KEY_SCHEMA, "quantidade_envios": "bigint", "percentual": "double"},
    )


def _track_earliest_lines(raw_df: DataFrame) -> DataFrame:
    """Emit the shipments whose earliest line arrived in the current batch, using a stateful aggregation.

    For each id, the state holds the `lowest` line so far, the `initial` line (the lowest in the id's first batch)
    and when each was `seen`. That is the batch start timestamp, which is stable across replays.
    """
    lines = standardize_shipments(raw_df).withColumns(
        {"line": struct(*_LINE_SCHEMA), "seen": current_timestamp()}
    )
    state_aggs = (
        "min(struct(line, seen)) AS lowest",
        "min(struct(seen, line)) AS initial",
        "max(seen) AS now",
    )
    return (
        lines.groupBy("id_transacao")
        .agg(*map(expr, state_aggs))
        .filter("lowest.seen = now")
    )


def _get_retractions(corrections: DataFrame, displaced: IncrementalTable) -> DataFrame:
    """Return the line previously counted for each shipment: its last stored correction, or else its initial line."""
    hours = [hour for (hour,) in corrections.select("first_hour").distinct().collect()]
    previous_df = displaced.read(hours).select(
        col("id_transacao").alias("held_id"), struct(*_LINE_SCHEMA).alias("held")
    )
    joined_df = corrections.join(previous_df, expr("id_transacao <=> held_id"), "left")
    return joined_df.selectExpr("coalesce(held, initial.line) AS line").select("line.*")


def _update_report(
    crm: DataFrame,
    displaced: IncrementalTable,
    report: IncrementalTable,
    rows: DataFrame,
    batch: int,
) -> None:
    batch_df = materialize(rows, report.spark)
    first_hour = "unix_seconds(initial.seen) div 3600 AS first_hour"
    corrections = batch_df.filter("initial.seen < now").selectExpr("*", first_hour)
    deltas = batch_df.selectExpr(
        "lowest.line.*", "1L AS quantidade_envios"
    ).unionByName(
        _get_retractions(corrections, displaced).selectExpr(
            "*", "-1L AS quantidade_envios"
        )
    )
    valid_deltas = with_rejection_flags(with_parsed_date(deltas), crm).filter(
        f"NOT {IS_REJECTED}"
    )
    counts = (
        report.read()
        .drop("percentual")
        .unionByName(
            valid_deltas.select(
                format_month("data_envio").alias("mes"),
                "status_entrega",
                "quantidade_envios",
            )
        )
        .groupBy(*_REPORT_KEY_SCHEMA)
        .agg(expr("sum(quantidade_envios) AS quantidade_envios"))
        .filter("quantidade_envios > 0")
    )
    # Write the report first: until the batch is committed to `displaced`, a replay computes the same deltas.
    report.replace(batch, with_month_share(counts))
    displaced.add(
        batch, corrections.select("id_transacao", "lowest.line.*", "first_hour")
    )


def start_status_share(
    spark: SparkSession,
    source: str,
    customers: str,
    output: str,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Maintain each status's share of monthly shipments as raw shipments arrive.

    Only a shipment's earliest line is counted. If it arrives after a duplicate, the duplicate's count is retracted.
    Each batch accesses state only for its own ids. The few lines that supersede another are also stored, partitioned
    by the hour their id was first seen, so a further correction to that id reads only that partition.
    Batches are identified by their start time, so the clock must not be set back past the previous batch's start.
    """
    crm = read_parquet(spark, customers, TABLE_SCHEMAS["clientes_crm"])
    require_unique_customers(crm)
    schema = {"id_transacao": "string", **_LINE_SCHEMA, "first_hour": "bigint"}
    displaced = IncrementalTable(
        spark,
        f"{output}/displaced",
        schema,
        merge=keep_first,
        partition_column="first_hour",
    )
    process_batch = partial(
        _update_report, crm, displaced, status_report_table(spark, output)
    )
    changes = _track_earliest_lines(
        read_stream(spark, source, "envios_brutos", options)
    )
    return start_batches(
        changes, process_batch, displaced, output, options, mode="update"
    )
