"""The date dimension of a star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.functions.dates import date_key

DATE_DIMENSION_SCHEMA = {
    "sk_tempo": "int",
    "data_completa": "date",
    "ano": "bigint",
    "mes": "bigint",
}


def build_date_dimension(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per distinct date, keyed by yyyymmdd, plus an all-null row if any date is null.

    The key is derived from the date, so fact tables can compute it with `date_key` and avoid a join.
    """
    return (
        df.selectExpr(f"`{date_col}` AS data_completa")
        .distinct()
        .select(
            date_key("data_completa").alias("sk_tempo"),
            "data_completa",
            expr("bigint(year(data_completa)) AS ano"),
            expr("bigint(month(data_completa)) AS mes"),
        )
    )
