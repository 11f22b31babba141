"""Data quality audits for the sales fact table: orphan items and control totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.operators.joins import join_dimension, with_duplicate_key_totals
from millrace.plans.retail.operational import OperationalTables


def find_orphan_items(tables: OperationalTables) -> DataFrame:
    """Return the order items excluded from the fact table, with reason flags and the lost revenue."""
    customers_df = tables.customers.selectExpr("cliente_id", "true AS has_customer")
    products_df = tables.products.selectExpr("produto_id", "true AS has_product")
    orders_df = join_dimension(
        tables.orders, customers_df, "cliente_id", spread_by="pedido_id", how="left"
    ).selectExpr(
        "pedido_id",
        "has_customer IS NULL AS no_customer",
        "data_pedido IS NULL AS no_date",
    )
    order_items_df = join_dimension(
        tables.items, orders_df, "pedido_id", spread_by="item_id", how="left"
    )
    return (
        join_dimension(
            order_items_df,
            products_df,
            "produto_id",
            spread_by="item_id",
            how="left",
            keys_from=tables.items,
        )
        .selectExpr(
            "item_id",
            "pedido_id",
            "produto_id",
            "valor_pago",
            "no_date IS NULL AS no_order",
            "has_product IS NULL AS no_product",
            "no_customer IS TRUE AS no_customer",
            "no_date IS TRUE AS no_date",
        )
        .filter("no_order OR no_product OR no_customer OR no_date")
    )


def compute_monthly_control_totals(fact_df: DataFrame) -> DataFrame:
    """Compute monthly fact table totals to reconcile a refresh. `shared_keys` counts rows with a duplicate key."""
    order_totals_df = (
        with_duplicate_key_totals(fact_df, "sk_venda", spread_by="nk_item", how="left")
        .groupBy("ano_mes", "nk_pedido_id")
        .agg(
            expr("count(*) AS fact_rows"),
            expr("sum(quantidade) AS quantidade"),
            expr("sum(receita) AS receita"),
            expr("count(group_rows) AS shared_keys"),
        )
    )
    return order_totals_df.groupBy(
        expr("ano_mes div 100 AS ano"), expr("bigint(ano_mes % 100) AS mes")
    ).agg(
        expr("sum(fact_rows) AS fact_rows"),
        expr("count(*) AS order_count"),
        expr("coalesce(sum(quantidade), 0) AS quantidade"),
        expr("CAST(coalesce(sum(receita), 0) AS decimal(38,2)) AS receita"),
        expr("sum(shared_keys) AS shared_keys"),
    )
