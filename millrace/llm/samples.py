"""Bounded random sampling for model fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row

# Extra rows the prefilter keeps beyond twice the sample size, so even a one-row sample is almost never undersized.
_OVERSAMPLE_ROWS = 100


def sample_rows(df: DataFrame, max_rows: int, sample_key: Column) -> list[Row]:
    """Collect up to `max_rows` rows with the lowest `sample_key`, a uniform random value from 0 to 1.

    A plain top-k would make every task send its own top rows, so rows unlikely to qualify are filtered out first.
    """
    candidates = df.filter(sample_key * df.count() < 2 * max_rows + _OVERSAMPLE_ROWS)
    return candidates.orderBy(sample_key).take(max_rows)
