"""Record validation and null filtering."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.numbers import parse_strict_integer
from millrace.sources.schemas import TABLE_SCHEMAS
from millrace.sources.tables import read_parquet, write_tables

logger = logging.getLogger(__name__)

REQUIRED_COLUMNS = ("idade", "renda")


@dataclass(frozen=True)
class FilterResult:
    """Rows that passed a filter, plus row counts where received = removed + kept."""

    rows: DataFrame
    received: int
    removed: int
    kept: int


@dataclass(frozen=True)
class ValidationResult:
    """The two tables written by a validation run, plus row counts where received = accepted + rejected."""

    accepted_rows: DataFrame
    rejected_rows: DataFrame
    received: int
    accepted: int
    rejected: int


def drop_incomplete(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS, enabled: bool = True
) -> FilterResult:
    """Drop only the rows with a null in any required column. If not `enabled`, keep all rows and log a warning."""
    if not enabled:
        logger.warning("cleaning is off: incomplete records are passed on")
    predicate = (
        " AND ".join(f"`{name}` IS NOT NULL" for name in required)
        if enabled and required
        else "true"
    )
    input_count, output_count = df.selectExpr(
        "count(*)", f"count_if({predicate})"
    ).first()
    logger.info(
        "received %d records, removed %d, kept %d",
        input_count,
        input_count - output_count,
        output_count,
    )
    return FilterResult(
        df.filter(predicate), input_count, input_count - output_count, output_count
    )


def validate(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Validate string columns as positive integers, adding `<column>_int`, `valid` and `reason` (the first error)."""
    when_clauses = (f"""WHEN `{name}` IS NULL THEN '{name}_null'
            WHEN `{name}_int` IS NULL THEN '{name}_not_integer'
            WHEN `{name}_int` <= 0 THEN '{name}_not_positive'""" for name in columns)
    reason_expr = f"CASE {' '.join(when_clauses)} END"
    parsed_df = df.withColumns(
        {f"{name}_int": parse_strict_integer(col(name)) for name in columns}
    )
    return parsed_df.selectExpr(
        "*", f"{reason_expr} IS NULL AS valid", f"{reason_expr} AS reason"
    )


def run_record_validation(
    spark: SparkSession, records: str, output: str
) -> ValidationResult:
    """Write the records with a positive integer age and income to `accepted`, and the others to `rejected`."""
    validated_df = validate(read_parquet(spark, records, TABLE_SCHEMAS["cadastros"]))
    output_tables = write_tables(
        output,
        {
            "accepted": validated_df.filter("valid"),
            "rejected": validated_df.filter("NOT valid"),
        },
    )
    accepted_count = output_tables["accepted"].count()
    rejected_count = output_tables["rejected"].count()
    logger.info(
        "received %d records, accepted %d, rejected %d",
        accepted_count + rejected_count,
        accepted_count,
        rejected_count,
    )
    return ValidationResult(
        output_tables["accepted"],
        output_tables["rejected"],
        accepted_count + rejected_count,
        accepted_count,
        rejected_count,
    )
