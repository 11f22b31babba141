"""Approximate and exact medians that scale to columns of any size."""

from __future__ import annotations

import math
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    when,
)

SKETCH_ACCURACY = 10_000
_NUM_QUANTILES = 1_000
# The bracket around the median spans at most four quantile intervals, and sketch error adds less than one more.
_BRACKET_SHARE = 5 / _NUM_QUANTILES


def approximate_median(rows: DataFrame, column: str) -> float | None:
    """Estimate the median in one pass, with a rank error of at most n / `SKETCH_ACCURACY`. Nulls are ignored."""
    return rows.agg(percentile_approx(column, 0.5, SKETCH_ACCURACY)).first()[0]


def exact_median(
    rows: DataFrame, column: str, tally_limit: int = 20_000
) -> float | None:
    """Return the exact median of finite values, ignoring nulls and averaging the middle two for an even count.

    Spark's `median` gathers every distinct value in one task. Instead, each pass of a quantile sketch
    narrows a bracket around the median by a factor of 200. Once it holds at most `tally_limit` values,
    the others are clamped to its bounds, which preserves the median, and the value counts are collected.
    """
    values = rows.selectExpr(f"double(`{column}`) AS value").filter("value IS NOT NULL")
    value = col("value")
    probabilities = expr(
        f"array({', '.join(f'{step / _NUM_QUANTILES}D' for step in range(_NUM_QUANTILES + 1))})"
    )
    low = -math.inf
    high = math.inf
    max_candidates = math.inf
    while max_candidates > tally_limit:
        value_in_bracket = when((value > low) & (value < high), value)
        total, num_below, num_inside, quantiles = values.agg(
            F.count("*"),
            count_if(value <= low),
            F.count(value_in_bracket),
            percentile_approx(value_in_bracket, probabilities, SKETCH_ACCURACY).alias(
                "cuts"
            ),
        ).first()
        if total == 0:
            return None
        middle_ranks = ((total + 1) // 2, total // 2 + 1)
        if num_inside == 0:
            break
        low_idx = (middle_ranks[0] - num_below) * _NUM_QUANTILES // num_inside - 1
        high_idx = (middle_ranks[1] - num_below - 1) * _NUM_QUANTILES // num_inside + 2
        low = low if low_idx < 0 else quantiles[min(low_idx, _NUM_QUANTILES)]
        high = high if high_idx > _NUM_QUANTILES else quantiles[max(high_idx, 0)]
        max_candidates = num_inside * _BRACKET_SHARE

    clamped = least(greatest(value, lit(low)), lit(high))
    value_counts = sorted(values.groupBy(clamped).count().collect())
    cumulative_counts = list(accumulate(count for _, count in value_counts))
    lower, upper = (
        value_counts[bisect_left(cumulative_counts, rank)][0] for rank in middle_ranks
    )
    return lower if lower == upper else lower / 2 + upper / 2
