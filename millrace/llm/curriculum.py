"""Source mixing with target weights that change over the course of training.

A *curriculum* is a table with one row per `source`, holding its overall `weight` and its `schedule`: relative
sampling rates at evenly spaced points from the start to the end of training, linearly interpolated. The integral of
that rate is the source's cumulative word target at any point. A document's position in training is the point at
which the cumulative target reaches the document's midpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    col,
    element_at,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    transform,
    when,
)

from millrace.errors import JobError
from millrace.functions.draws import draw
from millrace.llm.columns import (
    prefix_columns,
    prefixed_col,
    let,
    restore_columns,
    word_count,
)
from millrace.llm.running_totals import RunningTotals
from millrace.operators.numbering import with_sequential_key
from millrace.sources.scratch import materialize

CONSTANT_SCHEDULE = (1.0, 1.0)
DECREASING_SCHEDULE = (1.5, 1.0, 0.5)
INCREASING_SCHEDULE = (0.5, 1.0, 1.5)

_VALID_ENTRY_SQL = """weight >= 0 AND weight < double('inf') AND size(schedule) > 1 AND array_max(schedule) > 0
    AND forall(schedule, rate -> rate >= 0 AND rate < double('inf'))"""


def build_cyclic_curriculum(
    docs: DataFrame, cycle: Sequence[tuple[float, Sequence[float]]]
) -> DataFrame:
    """Assign the (weight, schedule) pairs in `cycle` to sources round-robin, in code point order with nulls last."""
    entries = array(
        *(
            struct(
                lit(float(weight)).alias("weight"),
                lit([*map(float, schedule)]).alias("schedule"),
            )
            for weight, schedule in cycle
        )
    )
    sources_df = with_sequential_key(
        docs.select("source").distinct(), "rank", [asc_nulls_last("source")], first=0
    )
    return sources_df.select(
        "source", entries[col("rank") % len(cycle)].alias("entry")
    ).select("source", "entry.*")


def _validate_curriculum(curriculum_df: DataFrame) -> DataFrame:
    is_valid = expr(f"count(*) = 1 AND every(({_VALID_ENTRY_SQL}) IS TRUE)")
    if (
        invalid_row := curriculum_df.groupBy("source")
        .agg(is_valid.alias("sound"))
        .filter("NOT sound")
        .first()
    ):
        raise JobError(
            f"source {invalid_row.source!r} needs one finite weight and two or more rates, none negative"
        )
    return curriculum_df


def _with_targets(sources_df: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate `budget` times the total word count by weight, redistributing any excess over a source's capacity."""
    capacity = col("source_size").cast("double") * max_epochs
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        has_capacity = weight * words_per_weight < capacity
        total_words, capped_words, uncapped_weight = sources_df.select(
            F.sum("source_size"),
            F.sum(when(~has_capacity, capacity)),
            F.sum(when(has_capacity, weight)),
        ).first()
        new_words_per_weight = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if new_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", least(weight * words_per_weight, capacity)
            )
        words_per_weight = new_words_per_weight


def _cumulative_integral(schedule: Column) -> Column:
    """Return the cumulative trapezoidal integral at each point of a schedule, assuming unit spacing."""
    areas = transform(
        F.slice(schedule, 2, F.size(schedule)),
        lambda rate, index: (schedule[index] + rate) / 2,
    )
    initial = lit([0.0]).cast("array<double>")
    return aggregate(
        areas, initial, lambda acc, area: array_append(acc, element_at(acc, -1) + area)
    )


def _inverse_cdf(fraction: Column, schedule: Column, integral: Column) -> Column:
    """Return the position, from 0 to 1, at which a schedule's integral reaches a positive `fraction` of its total."""
    target = fraction * element_at(integral, -1)

    def solve_in_segment(segment: Column) -> Column:
        remaining = target - integral[segment]
        rate = schedule[segment]
        slope = schedule[segment + 1] - schedule[segment]
        # Solve rate * t + slope * t^2 / 2 = remaining, in a form that also works when the slope is zero.
        t = (
            2
            * remaining
            / (rate + sqrt(greatest(rate * rate + 2 * slope * remaining, lit(0.0))))
        )
        return (segment + t) / (F.size(schedule) - 1)

    return let(
        F.size(F.filter(integral, lambda area: area < target)) - 1, solve_in_segment
    )


def schedule_documents(
    docs: DataFrame,
    curriculum_df: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size` in words, its source's `source_size` and `target`, and its `positions` in training.

    `budget` times the total word count is allocated to sources by weight, capped at `max_epochs` epochs per source.
    Each source is ordered by a hash of `seed`, id and text. Whole documents are sampled while their midpoint is
    within the target, so a source misses its target by at most half a document, however long that document is.
    A document gets one position, from 0 to 1, each time it is sampled.

    Null is treated as a regular source, and sources missing from the curriculum get weight 0. Texts that are null or
    have no words are never sampled. Null ids are allowed, and duplicate rows are sampled consecutively as separate
    documents. Other columns pass through, and empty input gives empty output. The sources table is never collected
    to the driver.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "the budget must not be negative, and every source may be read at least once"
        )
    group_key = struct("source").alias("group")
    totals = RunningTotals(
        prefix_columns(
            docs,
            group=group_key,
            amount=word_count(),
            draw=draw(seed, "mix", "doc_id", "text"),
        )
    )
    entries_df = _validate_curriculum(curriculum_df).select(
        group_key, "weight", col("schedule").cast("array<double>")
    )
    sources_df = (
        totals.per_group()
        .withColumnRenamed("total", "source_size")
        .join(entries_df, "group", "left")
    )
    sources_df = materialize(
        sources_df.fillna(0, "weight").withColumn(
            "integral", _cumulative_integral(col("schedule"))
        )
    )

    size, target = col("amount"), col("target")
    midpoints = array(
        *(
            epoch * col("source_size") + col("before") + size / 2
            for epoch in range(max_epochs)
        )
    )
    sampled = F.filter(midpoints, lambda midpoint: (size > 0) & (midpoint < target))
    return restore_columns(
        totals.per_row(_with_targets(sources_df, budget, max_epochs)),
        size=size,
        source_size=col("source_size"),
        target=target,
        positions=transform(
            sampled,
            lambda midpoint: _inverse_cdf(
                midpoint / target, col("schedule"), col("integral")
            ),
        ),
    )


def to_training_order(scheduled_df: DataFrame) -> DataFrame:
    """Explode `positions` into one row per sample, with a zero-based `epoch`, globally sorted by `position`."""
    exploded_df = prefix_columns(scheduled_df).select(
        "*", posexplode(prefixed_col("positions")).alias("epoch", "position")
    )
    return (
        restore_columns(exploded_df, "epoch", "position")
        .drop("positions")
        .orderBy("position", "source")
    )
