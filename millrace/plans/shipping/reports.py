"""Reports on loaded shipments."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, col, desc_nulls_last, expr

from millrace.functions.dates import month_start, format_month
from millrace.functions.numbers import percentage
from millrace.operators.forecast import forecast_series
from millrace.operators.numbering import with_sequential_key
from millrace.operators.series import estimate_drift, latest_month
from millrace.plans.shipping.star import REPORT_SCHEMAS
from millrace.session import run_together
from millrace.sources.scratch import materialize
from millrace.sources.warehouse import Warehouse


def aggregate_freight_by_state(
    shipments_df: DataFrame, customers_df: DataFrame, join_key: str
) -> DataFrame:
    """Sum freight in BRL per state for matched customers, with `report_order` ranking the largest total first.

    Pre-aggregating by `join_key` leaves one row per customer, so high-volume customers cannot skew the join.
    """
    totals_df = (
        shipments_df.groupBy(join_key)
        .agg(expr("sum(valor_frete_brl) AS freight"))
        .join(customers_df, join_key)
        .groupBy(col("regiao_estado").alias("estado"))
        .agg(expr("round(sum(freight), 2) AS total_frete_brl"))
    )
    sort_order = [desc_nulls_last("total_frete_brl"), asc_nulls_last("estado")]
    return with_sequential_key(totals_df, "report_order", sort_order).select(
        *REPORT_SCHEMAS["freight_by_state"]
    )


def with_month_share(counts_df: DataFrame) -> DataFrame:
    """Add `percentual`, the percentage of the monthly total, to counts grouped by `mes` and status.

    Statuses are free text, so a single month may have too many for one task. The monthly totals are broadcast instead,
    since four-digit years limit them to 120,000 months.
    """
    totals_df = counts_df.groupBy(col("mes").alias("_month")).agg(
        expr("sum(quantidade_envios) AS _month_total")
    )
    joined_df = counts_df.join(broadcast(totals_df), expr("mes <=> _month"))
    return joined_df.select(
        *counts_df.columns,
        percentage("quantidade_envios", "_month_total").alias("percentual"),
    )


def compute_status_shares(daily_counts_df: DataFrame) -> DataFrame:
    """Compute each status's monthly count and share from `shipments` counts by date and status."""
    monthly_counts_df = (
        daily_counts_df.groupBy(
            month_start("data_envio").alias("mes"), "status_entrega"
        )
        .agg(expr("sum(shipments) AS quantidade_envios"))
        .withColumn("mes", format_month("mes"))
    )
    numbered_df = with_sequential_key(
        with_month_share(monthly_counts_df), "report_order", ["mes", "status_entrega"]
    )
    return numbered_df.select(*REPORT_SCHEMAS["status_share_by_month"])


def forecast_freight(shipments_df: DataFrame) -> DataFrame:
    """Forecast freight spending per state under three scenarios, for twelve months from the latest shipment month."""
    monthly_df = materialize(
        shipments_df.groupBy(
            col("regiao_estado").alias("estado"),
            month_start("data_envio").alias("data_mes"),
        ).agg(expr("coalesce(sum(valor_frete_brl), 0D) AS freight"))
    )
    trends_df = estimate_drift(
        monthly_df, "estado", "freight", until=latest_month(monthly_df)
    )
    return forecast_series(trends_df, "estado").select(
        "estado", "step", "data_mes", "base", "optimistic", "pessimistic"
    )


def build_star_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build both reports from the stored star schema, keyed by name. A missing table raises an error that names it."""
    fact_df = warehouse.read("fato_envios")
    customers_df = warehouse.read("dim_cliente")
    daily_counts_df = (
        fact_df.groupBy("sk_tempo", "sk_status")
        .agg(expr("count(*) AS shipments"))
        .join(
            warehouse.read("dim_tempo").selectExpr(
                "sk_tempo", "data_completa AS data_envio"
            ),
            "sk_tempo",
        )
        .join(
            warehouse.read("dim_status").withColumnRenamed(
                "descricao_status", "status_entrega"
            ),
            "sk_status",
        )
    )
    freight_df, shares_df = run_together(
        warehouse.spark,
        lambda: aggregate_freight_by_state(fact_df, customers_df, "sk_cliente"),
        lambda: compute_status_shares(daily_counts_df),
    )
    return {"freight_by_state": freight_df, "status_share_by_month": shares_df}


def write_reports(warehouse: Warehouse) -> None:
    """Create or replace both report tables from the stored star schema."""
    run_together(
        warehouse.spark,
        *(
            partial(warehouse.replace, *report)
            for report in build_star_reports(warehouse).items()
        ),
    )
