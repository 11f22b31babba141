"""Range-partition documents by key into shards of roughly equal byte size, using sampled boundaries.

The key space starts as a single range. Each oversized range is sampled, weighted by row size, and split at the sample
quantiles. All ranges are then measured exactly, and this repeats until none is oversized. A shard consists of
consecutive ranges, so no task ever holds a whole shard. The sample size and boundary count scale with the number of
shards and shuffle partitions, not with the row count.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    broadcast,
    col,
    collect_set,
    expr,
    floor,
    from_json,
    get,
    greatest,
    lit,
    octet_length,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from millrace.functions.draws import draw, uniform
from millrace.llm.columns import prefix_columns, text_or_empty, restore_columns
from millrace.session import get_shuffle_partitions
from millrace.sources.scratch import materialize

_SAMPLES_PER_RANGE = 24
# A range is oversized if it exceeds this multiple of the target size.
_OVERSIZE_FACTOR = 2


@dataclass(frozen=True)
class _RangeBoundaries:
    """Sorted lower bounds of the ranges. Each is a `place` value: a struct of the key and a tiebreaker hash."""

    place_type: str
    as_json: str = "[]"
    size: int = 0

    def array(self) -> Column:
        return from_json(lit(self.as_json), f"array<{self.place_type}>")

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the index of the `range` containing each row's `place`, using binary search."""
        steps = [2**power for power in reversed(range(self.size.bit_length() + 1))]

        def advance(index: Column, step: Column) -> Column:
            return when(
                get(self.array(), index + step - 1) <= col("place"), index + step
            ).otherwise(index)

        return df.withColumn("range", aggregate(lit(steps), lit(0), advance))

    def including(self, split_points: DataFrame) -> _RangeBoundaries:
        merged = split_points.select(
            sort_array(array_union(self.array(), collect_set("cut"))).alias("places")
        )
        return _RangeBoundaries(
            self.place_type, *merged.select(to_json("places"), F.size("places")).first()
        )


def _boundary_before(column: str, within_key: Column) -> Column:
    """Return a boundary just before the value of `column` if `within_key`, otherwise before all rows with its key."""
    return struct(
        col(f"{column}.key"), when(within_key, col(f"{column}.tie")).alias("tie")
    ).alias("cut")


def _split_oversized_ranges(
    bucketed: DataFrame, oversized: DataFrame, target_bytes: float, seed: int
) -> DataFrame:
    """Return new boundaries for the `oversized` ranges, about `target_bytes` apart."""
    bytes_per_sample = target_bytes / _SAMPLES_PER_RANGE
    candidates = bucketed.filter(
        uniform(seed, "splitter", "place") * bytes_per_sample < col("size")
    )
    sample = candidates.join(broadcast(oversized), "range", "left_semi")
    weight = greatest("size", lit(bytes_per_sample))
    weighted = sample.select(
        "place",
        weight.alias("weight"),
        F.sum(weight)
        .over(Window.partitionBy("range").orderBy("place"))
        .alias("through"),
        F.sum(weight).over(Window.partitionBy("range", "place.key")).alias("key_bytes"),
    )
    quantiles = weighted.filter(col("through") % target_bytes < col("weight"))
    # Splitting off the last key guarantees that every oversized range shrinks, regardless of the sample.
    last_keys = oversized.select(
        _boundary_before("last", expr("first.key <=> last.key"))
    )
    return quantiles.select(
        _boundary_before("place", col("key_bytes") > _OVERSIZE_FACTOR * target_bytes)
    ).unionByName(last_keys)


def _compute_balanced_ranges(
    row_sizes: DataFrame, num_ranges: float, seed: int
) -> tuple[_RangeBoundaries, DataFrame]:
    """Return boundaries for about `num_ranges` ranges, none oversized, and the `rows` and `bytes` of each range."""
    target_bytes = (row_sizes.select(F.sum("size")).first()[0] or 0) / num_ranges
    boundaries = _RangeBoundaries(row_sizes.schema["place"].dataType.simpleString())
    agg_exprs = [
        "count(*) AS rows",
        "sum(size) AS bytes",
        "min(place) AS first",
        "max(place) AS last",
    ]
    for iteration_seed in count(seed):
        bucketed = boundaries.locate(row_sizes)
        ranges = materialize(bucketed.groupBy("range").agg(*map(expr, agg_exprs)))
        oversized = ranges.filter(
            (col("bytes") > _OVERSIZE_FACTOR * target_bytes)
            & (col("first") < col("last"))
        )
        if oversized.isEmpty():
            return boundaries, ranges
        boundaries = boundaries.including(
            _split_oversized_ranges(bucketed, oversized, target_bytes, iteration_seed)
        )


def _assign_ranges_to_shards(ranges: DataFrame, shards: int) -> DataFrame:
    """Return each range's `shard` and `first_slot`. A range is assigned to the shard containing its byte midpoint."""
    global_window = Window.partitionBy(lit(0))
    midpoint = F.sum("bytes").over(global_window.orderBy("range")) - col("bytes") / 2
    assigned = ranges.withColumn(
        "shard",
        floor(midpoint * shards / F.sum("bytes").over(global_window)).cast("int"),
    )
    first_slot = F.sum("rows").over(Window.partitionBy("shard").orderBy("range")) - col(
        "rows"
    )
    return assigned.select("range", "shard", first_slot.alias("first_slot"))


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: Column | None = None,
    tolerance: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size`, zero-based `shard` and contiguous zero-based `slot` within the shard, ordered by `key`.

    `size` is the UTF-8 byte length of the text plus 1, so null or empty text has size 1. Each shard deviates from the
    mean size by at most `tolerance` or the size of the largest row, whichever is greater; text is never split. The
    key is an integer or string, sorted nulls first, and defaults to a hash of the text and `seed` that shuffles the
    corpus. Rows with the same key share a shard unless their combined size exceeds the tolerance.

    Ties are broken by a hash of id and text, so null ids are allowed. Duplicate rows get adjacent slots in one shard.
    Other columns pass through. Empty input returns no rows, and very small input leaves some shards empty.
    """
    if shards < 1 or tolerance <= 0:
        raise ValueError("the number of shards and the tolerance must be positive")
    key = draw(seed, "shard", text_or_empty()) if key is None else key
    keyed = prefix_columns(
        docs,
        place=struct(key.alias("key"), xxhash64("doc_id", "text").alias("tie")),
        size=octet_length(text_or_empty()).cast("long") + 1,
    )
    num_ranges = max(
        shards * _OVERSIZE_FACTOR / tolerance, get_shuffle_partitions(docs.sparkSession)
    )
    boundaries, ranges = _compute_balanced_ranges(
        materialize(keyed.select("place", "size")), num_ranges, seed
    )
    assigned = boundaries.locate(keyed).join(
        broadcast(_assign_ranges_to_shards(ranges, shards)), "range", "left"
    )
    slot = (
        col("first_slot")
        + row_number().over(Window.partitionBy("range").orderBy("place"))
        - 1
    )
    return restore_columns(assigned.withColumn("slot", slot), "size", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new Parquet directory, partitioned by shard with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
