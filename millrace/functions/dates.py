"""Date and time expressions that are independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_format,
    expr,
    substring_index,
    when,
)

_DAY_FIRST_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_YEAR_FIRST_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def parse_date(text: Column) -> Column:
    """Parse day/month/year or year-month-day with optional zero padding. Return null for any other input."""
    year, month, day = (
        substring_index(substring_index(text, "/", field), "/", -1)
        for field in (3, 2, 1)
    )
    reordered = concat_ws("-", year, month, day)
    return (
        when(text.rlike(_YEAR_FIRST_PATTERN), text)
        .when(text.rlike(_DAY_FIRST_PATTERN), reordered)
        .try_cast("date")
    )


def date_key(col_name: str) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return expr(
        f"year(`{col_name}`) * 10000 + month(`{col_name}`) * 100 + day(`{col_name}`)"
    )


def month_key(col_name: str) -> Column:
    """Convert a date to a yyyymm integer key."""
    return expr(f"year(`{col_name}`) * 100 + month(`{col_name}`)")


def month_start(col_name: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return expr(f"trunc(date(`{col_name}`), 'month')")


def format_month(col_name: str, pattern: str = "yyyy-MM") -> Column:
    """Format a date's month as a string."""
    return date_format(col(col_name).cast("timestamp_ntz"), pattern)


def calendar_months_between(start_col: str, end_col: str) -> Column:
    """Return the number of calendar months from `start_col` to `end_col`."""
    return expr(
        f"(year(`{end_col}`) - year(`{start_col}`)) * 12 + month(`{end_col}`) - month(`{start_col}`)"
    )


def epoch_micros(col_name: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to microseconds since the Unix epoch, ignoring clock changes such as DST."""
    return expr(
        f"(`{col_name}` - TIMESTAMP_NTZ '1970-01-01 00:00:00') div INTERVAL '0.000001' SECOND"
    )
