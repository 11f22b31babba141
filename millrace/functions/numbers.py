"""Numeric expressions that safely handle nulls, NaN, infinities and division by zero."""

from __future__ import annotations

import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import exp, expr, format_number, translate, when


def is_finite_sql(col_name: str) -> str:
    """Return a SQL predicate for finite values. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"(abs(double(`{col_name}`)) <= {sys.float_info.max!r}D)"


def finite_or_default_sql(col_name: str, fallback: str = "NULL") -> str:
    """Return SQL that casts the column to double, using `fallback` for null, NaN or infinite values.

    Expressions for wide tables are built as SQL strings, which Spark parses in one call per column.
    """
    return f"if({is_finite_sql(col_name)}, double(`{col_name}`), {fallback})"


def finite_or_null(col_name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    return expr(finite_or_default_sql(col_name))


def all_finite(col_names: Iterable[str]) -> Column:
    """Return a predicate that is true when all the given columns are finite.

    Only a finite value times 0 equals 0. A single sum generates far less code than one comparison per column.
    """
    return expr(f"{' + '.join(f'`{name}` * 0D' for name in col_names)} <=> 0D")


def count_missing(col_names: Iterable[str]) -> Column:
    """Count the null, NaN or infinite values across the given columns in each row."""
    return expr(" + ".join(f"if({is_finite_sql(name)}, 0, 1)" for name in col_names))


def parse_strict_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional leading minus sign as a bigint. Return null for any other input."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text).try_cast("bigint")


def percentage(part_col: str, total_col: str) -> Column:
    """Return 100 * part / total, rounded half away from zero to two decimals, or null if the total is 0.

    Accepts counts or amounts with two decimal places. Rounding uses integer division on exact values,
    because floating-point error could put a tie just below the halfway point.
    """
    numerator, denominator = (
        f"abs(CAST(`{name}` AS decimal(30,2)))" for name in (part_col, total_col)
    )
    basis_points = (
        f"(20000 * {numerator} + {denominator}) div nullif(2 * {denominator}, 0)"
    )
    return expr(
        f"if((`{part_col}` < 0) = (`{total_col}` < 0), 1, -1) * ({basis_points}) / 100D"
    )


def logistic(z: Column) -> Column:
    """Compute the sigmoid 1 / (1 + e^-z), which saturates at 0 and 1 for extreme z."""
    return 1.0 / (1.0 + exp(-z))


def format_with_thousands_dots(number: Column) -> Column:
    """Format a number as an integer with dots as thousands separators, regardless of locale."""
    return translate(format_number(number, 0), ",", ".")
