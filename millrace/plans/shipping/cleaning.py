"""Cleaning transformations for shipments and customers.

Step order affects the result: IDs are standardized before deduplication, and the median freight
is computed after deduplication but before any shipment is rejected for other reasons.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, isnull, lit

from millrace.functions.dates import parse_date
from millrace.functions.numbers import finite_or_null
from millrace.functions.text import (
    digits_only,
    empty_as_null,
    repair_mojibake,
    standardize,
)
from millrace.operators.joins import join_dimension, with_duplicate_key_totals
from millrace.operators.keys import UniqueKey, validate_keys
from millrace.operators.median import exact_median
from millrace.operators.rows import first_per_key, standardize_text_columns
from millrace.sources.scratch import materialize

# Defaults for the exchange rate (BRL per USD) and for a missing customer tier.
USD_TO_BRL = 5.20
UNKNOWN_CATEGORY = "nao informado"

# Number of digits in the tax ID of an individual (CPF) and of a company (CNPJ).
CPF_DIGITS = 11
CNPJ_DIGITS = 14


def standardize_shipments(raw: DataFrame) -> DataFrame:
    """Standardize the export's text columns and set empty strings and non-finite freight to null, keeping all rows."""
    text_columns = ("id_transacao", "data_envio", "status_entrega")
    return (
        raw.withColumns({name: empty_as_null(col(name)) for name in text_columns})
        .transform(standardize_text_columns)
        .withColumn("valor_frete_usd", finite_or_null("valor_frete_usd"))
        .withColumnRenamed("id_cliente", "cliente_id")
    )


def keep_first(shipments: DataFrame) -> DataFrame:
    """Deduplicate by shipment ID, keeping the lowest line number. All rows with a null ID count as one shipment."""
    return first_per_key(shipments, ["id_transacao"], ["linha"])


def with_parsed_date(shipments: DataFrame) -> DataFrame:
    """Parse the standardized `data_envio` string as a date. Unparseable values become null."""
    return shipments.withColumn("data_envio", parse_date(col("data_envio")))


def deduplicate_shipments(raw: DataFrame) -> DataFrame:
    """Return one standardized row per shipment, with its date parsed. Missing freight is left null."""
    return with_parsed_date(keep_first(standardize_shipments(raw))).drop("lote")


def impute_freight(
    shipments: DataFrame,
    exchange_rate: float = USD_TO_BRL,
    median: Callable[[DataFrame, str], float | None] = exact_median,
) -> DataFrame:
    """Impute missing freight with the median, flag those rows as `imputed` and add `valor_frete_brl`.

    The input is materialized because the median takes extra passes, so select only the required columns first.
    """
    materialized_df = materialize(shipments)
    freight_usd = coalesce(
        "valor_frete_usd", lit(median(materialized_df, "valor_frete_usd"))
    )
    return materialized_df.withColumns(
        {
            "imputed": isnull("valor_frete_usd"),
            "valor_frete_usd": freight_usd,
            "valor_frete_brl": freight_usd * exchange_rate,
        }
    )


def classify_date_formats(raw: DataFrame) -> DataFrame:
    """Parse each row's date and classify its format as 'day_first', 'iso', 'missing' or 'unreadable'."""
    return (
        raw.select("linha", standardize(empty_as_null(col("data_envio"))).alias("text"))
        .withColumn("data_completa", parse_date(col("text")))
        .selectExpr(
            "linha",
            "data_completa",
            """CASE WHEN text IS NULL THEN 'missing'
                    WHEN data_completa IS NULL THEN 'unreadable'
                    WHEN contains(text, '/') THEN 'day_first'
                    ELSE 'iso' END AS outcome""",
        )
    )


def repair_customers(crm: DataFrame) -> DataFrame:
    """Repair mojibake in customer names and tiers without any other cleaning. `repaired` flags the changed rows."""
    columns = ("nome_completo", "categoria_conta")
    return (
        crm.select("cliente_id", *columns, array(*columns).alias("_before"))
        .withColumns({name: repair_mojibake(col(name)) for name in columns})
        .withColumn("repaired", array(*columns) != col("_before"))
        .drop("_before")
    )


def clean_customers(crm: DataFrame) -> DataFrame:
    """Standardize CRM text columns, strip non-digits from tax IDs and fill missing tiers with the default."""
    return standardize_text_columns(crm).withColumns(
        {
            "documento_cpf_cnpj": digits_only(col("documento_cpf_cnpj")),
            "categoria_conta": coalesce("categoria_conta", lit(UNKNOWN_CATEGORY)),
        }
    )


def require_unique_customers(crm: DataFrame) -> None:
    """Raise if a customer ID is duplicated, since the join would fan out that customer's shipments."""
    validate_keys(UniqueKey("clientes_crm", "cliente_id", crm))


def count_customers_per_document(customers: DataFrame) -> DataFrame:
    """Return each cleaned customer's tax ID, its type (`kind`) and the number of customers sharing it (`holders`)."""
    documents = customers.selectExpr("cliente_id", "documento_cpf_cnpj AS documento")
    return with_duplicate_key_totals(
        documents, "documento", spread_by="cliente_id", how="left"
    ).selectExpr(
        "cliente_id",
        "documento",
        f"""CASE WHEN length(documento) = {CPF_DIGITS} THEN 'cpf'
                 WHEN length(documento) = {CNPJ_DIGITS} THEN 'cnpj'
                 WHEN documento IS NOT NULL THEN 'other' END AS kind""",
        "if(documento <> '', coalesce(group_rows, 1), NULL) AS holders",
    )


def join_customers(
    shipments: DataFrame,
    customers: DataFrame,
    how: str = "left",
    raw: DataFrame | None = None,
) -> DataFrame:
    """Join shipments to `customers` on `cliente_id`.

    Unless `shipments` is materialized, pass the `raw` export so skewed join keys can be detected from it instead.
    """
    join_keys = None if raw is None else raw.selectExpr("id_cliente AS cliente_id")
    return join_dimension(
        shipments,
        customers,
        "cliente_id",
        spread_by="linha",
        how=how,
        keys_from=join_keys,
    )


def filter_complete(shipments: DataFrame) -> DataFrame:
    """Return shipments with a non-null date and status."""
    return shipments.filter("data_envio IS NOT NULL AND status_entrega IS NOT NULL")


def filter_loadable(
    shipments: DataFrame, customers: DataFrame, raw: DataFrame | None = None
) -> DataFrame:
    """Inner join complete shipments to their CRM customers, returning the rows eligible for the fact table."""
    return join_customers(filter_complete(shipments), customers, "inner", raw)
