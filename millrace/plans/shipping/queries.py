"""Shipping queries over a directory containing the `envios_brutos` and `clientes_crm` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.median import approximate_median
from millrace.operators.rows import standardize_text_columns
from millrace.plans.shipping import audits, cleaning, reports, star
from millrace.sources.tables import read_table


def _read_raw_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "envios_brutos")


def _read_crm(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clientes_crm")


def _read_deduplicated_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.deduplicate_shipments(_read_raw_shipments(spark, data_dir))


def _read_customer_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_customers(_read_crm(spark, data_dir)).select(
        "cliente_id", "regiao_estado"
    )


def crm_mojibake_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair mojibake (UTF-8 decoded as Latin-1) in customer names and tiers."""
    return cleaning.repair_customers(_read_crm(spark, data_dir))


def crm_text_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the encoding of every CRM text column, lowercase it and fold it to ASCII."""
    return standardize_text_columns(_read_crm(spark, data_dir))


def crm_document_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's digits-only tax ID, its type, and the number of customers that share it."""
    return cleaning.count_customers_per_document(
        cleaning.clean_customers(_read_crm(spark, data_dir))
    )


def shipments_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first row per shipment ID, ignoring differences in the ID's case, accents or encoding."""
    return cleaning.keep_first(
        cleaning.standardize_shipments(_read_raw_shipments(spark, data_dir))
    ).drop("lote")


def shipments_parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed date and detected date format for every row of the export."""
    return cleaning.classify_date_formats(_read_raw_shipments(spark, data_dir))


def shipments_freight_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's freight in USD and BRL, imputing missing values with the exact median."""
    shipments_df = _read_deduplicated_shipments(spark, data_dir).select(
        "linha", "id_transacao", "valor_frete_usd"
    )
    imputed_df = cleaning.impute_freight(shipments_df)
    return imputed_df.select(
        "linha", "id_transacao", "imputed", "valor_frete_usd", "valor_frete_brl"
    )


def shipments_freight_fill_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing freight with a single-pass approximate median whose rank error is at most 0.01 percent."""
    shipments_df = _read_deduplicated_shipments(spark, data_dir).select(
        "linha", "valor_frete_usd"
    )
    return cleaning.impute_freight(shipments_df, median=approximate_median).selectExpr(
        "linha",
        "if(imputed, NULL, valor_frete_usd) AS observed_usd",
        "imputed",
        "valor_frete_usd",
    )


def shipments_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join cleaned shipments to cleaned customers. Customer attributes are null for unmatched shipments."""
    crm_df = _read_crm(spark, data_dir)
    cleaning.require_unique_customers(crm_df)
    shipments_df = cleaning.impute_freight(
        _read_deduplicated_shipments(spark, data_dir)
    )
    return cleaning.join_customers(
        shipments_df, cleaning.clean_customers(crm_df)
    ).select(
        "linha",
        "id_transacao",
        "cliente_id",
        "data_envio",
        "status_entrega",
        "valor_frete_usd",
        "valor_frete_brl",
        "nome_completo",
        "documento_cpf_cnpj",
        "regiao_estado",
        "categoria_conta",
    )


def shipments_repeat_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each duplicated shipment, count the dropped rows that conflict with the retained row, per field."""
    return audits.find_duplicate_conflicts(
        cleaning.with_parsed_date(
            cleaning.standardize_shipments(_read_raw_shipments(spark, data_dir))
        )
    )


def shipping_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned customer dimension, with surrogate keys 1..n ordered by customer ID."""
    return star.build_customer_dimension(_read_crm(spark, data_dir))


def shipping_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the shipment dates."""
    return star.build_time_dimension(_read_deduplicated_shipments(spark, data_dir))


def shipping_dim_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the delivery status dimension, with surrogate keys 1..n in lexicographic order."""
    return star.build_status_dimension(_read_deduplicated_shipments(spark, data_dir))


def shipping_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row that reconciles row counts from the raw export to the fact table."""
    return audits.reconcile_row_counts(
        _read_raw_shipments(spark, data_dir), _read_crm(spark, data_dir)
    )


def shipping_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments excluded from the fact table because their customer, date or status is missing."""
    return audits.find_orphan_shipments(
        cleaning.impute_freight(_read_deduplicated_shipments(spark, data_dir)),
        _read_crm(spark, data_dir),
    )


def freight_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total freight in BRL per customer state, largest first."""
    shipments_df = cleaning.impute_freight(
        _read_deduplicated_shipments(spark, data_dir).drop("linha", "id_transacao")
    )
    return reports.aggregate_freight_by_state(
        cleaning.filter_complete(shipments_df),
        _read_customer_states(spark, data_dir),
        "cliente_id",
    )


def status_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each month's shipments by delivery status."""
    raw_df = _read_raw_shipments(spark, data_dir)
    loadable_df = cleaning.filter_loadable(
        cleaning.deduplicate_shipments(raw_df),
        _read_crm(spark, data_dir).select("cliente_id"),
        raw_df,
    )
    return reports.compute_status_shares(
        loadable_df.selectExpr("data_envio", "status_entrega", "1L AS shipments")
    )


def freight_forecast_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve months of freight spending per customer state under three scenarios."""
    shipments_df = cleaning.impute_freight(
        _read_deduplicated_shipments(spark, data_dir).drop("id_transacao")
    )
    return reports.forecast_freight(
        cleaning.filter_loadable(shipments_df, _read_customer_states(spark, data_dir))
    )
