"""Check which source table columns can serve as a primary key or a unique join key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.keys import UniqueKey, check_keys
from millrace.plans.retail.operational import TABLE_NAMES
from millrace.plans.shipping.cleaning import clean_customers, standardize_shipments
from millrace.sources.schemas import TABLE_SCHEMAS, first_column
from millrace.sources.tables import read_table, write_table

_TABLES_WITH_IDS = ("clientes_crm", *TABLE_NAMES, "leituras_compressor", "cadastros")


def candidate_keys(spark: SparkSession, source: str) -> list[UniqueKey]:
    """Return the candidate keys: each table's ID, plus the shipment ID and tax ID as cleaned for the warehouse."""
    return [
        *(
            UniqueKey(
                name, first_column(TABLE_SCHEMAS[name]), read_table(spark, source, name)
            )
            for name in _TABLES_WITH_IDS
        ),
        UniqueKey(
            "envios_brutos",
            "id_transacao",
            standardize_shipments(read_table(spark, source, "envios_brutos")),
        ),
        UniqueKey(
            "clientes_crm",
            "documento_cpf_cnpj",
            clean_customers(read_table(spark, source, "clientes_crm")),
        ),
    ]


def run_key_check(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Validate the candidate keys of the source tables and write all duplicate values to `repeated_keys`.

    If `strict`, a violation fails the job after the duplicates have been written.
    """
    report = check_keys(candidate_keys(spark, source))
    write_table(report.repeated, f"{output}/repeated_keys")
    if strict:
        report.raise_on_violation()
    return report.summary
