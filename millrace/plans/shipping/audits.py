"""Audits of the rows that deduplication and the star schema's inner joins would otherwise drop silently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from millrace.operators.joins import with_duplicate_key_totals
from millrace.plans.shipping.cleaning import deduplicate_shipments, join_customers

IS_REJECTED = "(no_customer OR no_date OR no_status)"

_COMPARED_FIELDS = {
    "other_customer": "cliente_id",
    "other_date": "data_envio",
    "other_freight": "valor_frete_usd",
    "other_status": "status_entrega",
}


def with_rejection_flags(
    shipments: DataFrame, crm: DataFrame, raw: DataFrame | None = None
) -> DataFrame:
    """Flag the reasons a shipment is excluded from the fact table: `no_customer`, `no_date` and `no_status`."""
    return (
        join_customers(
            shipments, crm.selectExpr("cliente_id", "true AS _known"), raw=raw
        )
        .selectExpr(
            "*",
            "_known IS NULL AS no_customer",
            "data_envio IS NULL AS no_date",
            "status_entrega IS NULL AS no_status",
        )
        .drop("_known")
    )


def find_orphan_shipments(shipments: DataFrame, crm: DataFrame) -> DataFrame:
    """Return cleaned shipments excluded from the fact table, with their rejection flags and freight amounts."""
    return (
        with_rejection_flags(shipments, crm)
        .filter(IS_REJECTED)
        .select(
            "linha",
            "id_transacao",
            "cliente_id",
            "no_customer",
            "no_date",
            "no_status",
            "valor_frete_brl",
        )
    )


def reconcile_row_counts(raw: DataFrame, crm: DataFrame) -> DataFrame:
    """Return one row of reconciliation counts, where shipments read = duplicates removed + rejected + loaded."""
    counts = with_rejection_flags(deduplicate_shipments(raw), crm, raw).selectExpr(
        "count(*) AS kept",
        "count_if(valor_frete_usd IS NULL) AS freight_filled",
        *(
            f"count_if({flag}) AS {flag}"
            for flag in ("no_customer", "no_date", "no_status")
        ),
        f"count_if({IS_REJECTED}) AS lost",
        f"count_if(NOT {IS_REJECTED}) AS loaded",
    )
    shipments_read = raw.selectExpr("count(*)").scalar()
    return counts.select(
        shipments_read.alias("shipments_read"),
        crm.selectExpr("count(*)").scalar().alias("customers_read"),
        (shipments_read - col("kept")).alias("repeats_removed"),
        "*",
        crm.selectExpr("count_if(categoria_conta IS NULL)")
        .scalar()
        .alias("categories_filled"),
    )


def find_duplicate_conflicts(shipments: DataFrame) -> DataFrame:
    """For each duplicated shipment ID, count the discarded rows that conflict with the retained row.

    The input must already be standardized and have parsed dates.
    """
    first_row_expr = (
        f"min_by(struct({', '.join(_COMPARED_FIELDS.values())}), linha) AS kept"
    )
    conflict_exprs = {
        alias: f"NOT ({field} <=> kept.{field})"
        for alias, field in _COMPARED_FIELDS.items()
    }
    return (
        with_duplicate_key_totals(
            shipments, "id_transacao", first_row_expr, spread_by="linha"
        )
        .groupBy("id_transacao")
        .agg(
            expr("min(linha) AS kept_linha"),
            expr("max(linha) AS last_linha"),
            expr("count(*) - 1 AS discarded"),
            *(
                expr(f"count_if({condition}) AS {alias}")
                for alias, condition in conflict_exprs.items()
            ),
            expr(f"count_if({' OR '.join(conflict_exprs.values())}) AS conflicting"),
        )
        .select(
            "kept_linha",
            "id_transacao",
            "last_linha",
            "discarded",
            *conflict_exprs,
            "conflicting",
        )
    )
