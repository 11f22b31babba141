"""The shipping star schema: one fact row per shipment, with customer, date and status dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from millrace.functions.dates import date_key
from millrace.operators.calendar import DATE_DIMENSION_SCHEMA, build_date_dimension
from millrace.operators.joins import join_dimension
from millrace.operators.numbering import with_sequential_key
from millrace.plans.shipping.cleaning import clean_customers, filter_loadable
from millrace.session import run_together
from millrace.sources.warehouse import Warehouse

STAR = {
    "dim_cliente": {
        "sk_cliente": "bigint",
        "nk_cliente": "bigint",
        "nome_completo": "string",
        "documento_cpf_cnpj": "string",
        "regiao_estado": "string",
        "categoria_conta": "string",
    },
    "dim_tempo": DATE_DIMENSION_SCHEMA,
    "dim_status": {"sk_status": "bigint", "descricao_status": "string"},
    "fato_envios": {
        "sk_envio": "bigint",
        "nk_transacao": "string",
        "sk_cliente": "bigint",
        "sk_tempo": "int",
        "sk_status": "bigint",
        "valor_frete_usd": "double",
        "valor_frete_brl": "double",
    },
}

REPORT_SCHEMAS = {
    "freight_by_state": {
        "estado": "string",
        "total_frete_brl": "double",
        "report_order": "bigint",
    },
    "status_share_by_month": {
        "mes": "string",
        "status_entrega": "string",
        "quantidade_envios": "bigint",
        "percentual": "double",
        "report_order": "bigint",
    },
}


def shipping_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Return the `shipping` warehouse under `location`."""
    return Warehouse(spark, location, "shipping", {**STAR, **REPORT_SCHEMAS})


def build_customer_dimension(crm_df: DataFrame) -> DataFrame:
    """Assign surrogate keys in ID order, then clean the customers. Cleaning runs last because a sort reads its input twice."""
    keyed_df = with_sequential_key(
        crm_df.withColumnRenamed("cliente_id", "nk_cliente"),
        "sk_cliente",
        ["nk_cliente"],
    )
    return clean_customers(keyed_df)


def build_time_dimension(shipments_df: DataFrame) -> DataFrame:
    """Build the date dimension from the distinct shipment dates."""
    return build_date_dimension(shipments_df, "data_envio")


def build_status_dimension(shipments_df: DataFrame) -> DataFrame:
    """Build the status dimension, keyed in lexicographic order with null last. Free-text statuses can make it large."""
    statuses_df = shipments_df.selectExpr(
        "status_entrega AS descricao_status"
    ).distinct()
    return with_sequential_key(
        statuses_df, "sk_status", [asc_nulls_last("descricao_status")]
    )


def build_shipment_fact(
    shipments_df: DataFrame, customers_df: DataFrame, statuses_df: DataFrame
) -> DataFrame:
    """Look up dimension keys for the loadable shipments and assign surrogate keys in shipment ID order."""
    fact_df = join_dimension(
        filter_loadable(
            shipments_df,
            customers_df.selectExpr("nk_cliente AS cliente_id", "sk_cliente"),
        ),
        statuses_df.selectExpr("descricao_status AS status_entrega", "sk_status"),
        "status_entrega",
        spread_by="linha",
        keys_from=shipments_df,
    ).select(
        col("id_transacao").alias("nk_transacao"),
        "sk_cliente",
        date_key("data_envio").alias("sk_tempo"),
        "sk_status",
        "valor_frete_usd",
        "valor_frete_brl",
    )
    return with_sequential_key(fact_df, "sk_envio", [asc_nulls_last("nk_transacao")])


def load_star(
    warehouse: Warehouse, shipments_df: DataFrame, crm_df: DataFrame
) -> DataFrame:
    """Create or replace the four tables from the cleaned shipments and raw CRM data, and return the stored fact table."""
    customer_dim_df, status_dim_df, _ = run_together(
        warehouse.spark,
        lambda: warehouse.replace("dim_cliente", build_customer_dimension(crm_df)),
        lambda: warehouse.replace("dim_status", build_status_dimension(shipments_df)),
        lambda: warehouse.replace("dim_tempo", build_time_dimension(shipments_df)),
    )
    return warehouse.replace(
        "fato_envios", build_shipment_fact(shipments_df, customer_dim_df, status_dim_df)
    )
