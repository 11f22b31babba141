from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col

from millrace.functions.dates import date_key, epoch_micros, format_month, parse_date
from millrace.functions.numbers import (
    percentage,
    parse_strict_integer,
    format_with_thousands_dots,
)
from millrace.sources.scratch import materialize
from tests.support import make_df


def evaluate_column(spark, column, cases, **schema):
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    return dict(
        zip(
            cases,
            make_df(spark, rows, **schema).select(column).toArrow()[0].to_pylist(),
        )
    )


def test_parse_date_accepts_only_day_first_and_iso_formats(spark):
    cases = {
        "01/08/2026": date(2026, 8, 1),
        "1/8/2026": date(2026, 8, 1),
        "2026-8-01": date(2026, 8, 1),
        "29/02/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "0001-01-01": date(1, 1, 1),
        **dict.fromkeys(
            [
                "31/02/2026",
                "29/02/1900",
                "01/08/26",
                "2026/08/01",
                "0000-01-01",
                "2026-08",
            ]
        ),
        **dict.fromkeys(
            [
                "2026-08-01 10:00",
                "2026-08-01T",
                " 2026-08-01",
                "2026-08-01\n",
                "001/8/2026",
                "",
                None,
            ]
        ),
    }
    assert (
        evaluate_column(spark, parse_date(col("text")), cases, text="string") == cases
    )


def test_min_and_max_dates_can_be_materialized_and_converted_to_keys(spark):
    df = materialize(
        make_df(spark, [(date(1, 1, 1),), (date(9999, 12, 31),)], day="date")
    )
    assert sorted(df.select(date_key("day"), format_month("day")).collect()) == [
        (10101, "0001-01"),
        (99991231, "9999-12"),
    ]


def test_epoch_micros_ignores_session_time_zone_dst(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2026-03-08 01:30:00' a, TIMESTAMP_NTZ '2026-03-08 03:30:00.000001' b"
    )
    assert df.select(epoch_micros("b") - epoch_micros("a")).first()[0] == 7_200_000_001


def test_percentage_rounds_exact_quotient(spark):
    counts = {
        (1, 800): 0.13,
        (201, 20_000): 1.01,
        (1, 3): 33.33,
        (0, 5): 0.0,
        (2**62, 2**63 - 1): 50.0,
        (1, 0): None,
    }
    assert (
        evaluate_column(
            spark, percentage("part", "whole"), counts, part="bigint", whole="bigint"
        )
        == counts
    )
    amounts = {
        (Decimal("-0.01"), Decimal(8)): -0.13,
        (Decimal("-0.01"), Decimal(-8)): 0.13,
    }
    assert (
        evaluate_column(
            spark, percentage("a", "b"), amounts, a="decimal(38,2)", b="decimal(38,2)"
        )
        == amounts
    )


def test_parse_strict_integer(spark):
    cases = {
        "007": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        **dict.fromkeys([str(2**63), "+5", " 5", "5\n", "5.0", "５", "-", "", None]),
    }
    assert (
        evaluate_column(spark, parse_strict_integer(col("text")), cases, text="string")
        == cases
    )


def test_formats_with_dot_as_thousands_separator(spark):
    cases = {
        1234567: "1.234.567",
        -1200: "-1.200",
        0: "0",
        2**63 - 1: "9.223.372.036.854.775.807",
    }
    assert (
        evaluate_column(
            spark, format_with_thousands_dots(col("units")), cases, units="bigint"
        )
        == cases
    )
