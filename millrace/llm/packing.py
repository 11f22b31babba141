"""Pack document pieces into as few training sequences as possible, without splitting them further.

Only the length histogram is collected to the driver. The packing plan built from it specifies how many pieces of each
length go into which sequences. Each piece is then assigned a position based on its rank among pieces of equal length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)

from millrace.errors import JobError
from millrace.functions.draws import draw
from millrace.llm.columns import prefix_columns, restore_columns
from millrace.llm.packing_plan import PackingPattern, plan_packing
from millrace.llm.running_totals import RunningTotals
from millrace.sources.scratch import materialize
from millrace.sources.tables import create_small_dataframe

_RUN_SCHEMA = dict.fromkeys(
    ["group", "first_rank", "pieces", "per_sequence", "first_sequence", "first_offset"],
    "long",
)


def _iter_runs(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one `_RUN_SCHEMA` row per pattern and length, mapping a range of ranks to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.pieces.items():
            yield length, next_rank[
                length
            ], copies * pattern.sequences, copies, sequence_id, offset
            next_rank[length] += copies * pattern.sequences
            offset += copies * length
        sequence_id += pattern.sequences


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add `sequence_id` and `offset` to the output of `tokenize_into_pieces`. Both are zero-based and leave no gaps.

    Pieces of equal length are ranked by a hash of `seed`, id, piece number and checksum, which makes packing
    deterministic and avoids skew on very common lengths. Null ids are allowed, and each duplicate row gets its own
    position. Other columns pass through; drop `ids` first if only the layout is needed. Empty input returns no
    rows. Raises `JobError` if any `length` is not between 1 and `capacity`.
    """
    length = coalesce("length", lit(0)).cast("long")
    sort_key = draw(seed, "pack", "doc_id", "piece", "ids_crc32")
    totals = RunningTotals(
        prefix_columns(materialize(pieces), group=length, amount=lit(1), draw=sort_key)
    )
    histogram = dict(totals.per_group().take(capacity + 1))
    if not all(1 <= length <= capacity for length in histogram):
        raise JobError(f"every piece must have from 1 to {capacity} tokens")
    runs = create_small_dataframe(
        pieces.sparkSession,
        list(_iter_runs(plan_packing(histogram, capacity))),
        _RUN_SCHEMA,
    )

    joined = (
        totals.per_row()
        .join(broadcast(runs), "group")
        .withColumn("rank", expr("before - first_rank"))
    )
    return restore_columns(
        joined.filter("rank >= 0 AND rank < pieces"),
        sequence_id=expr("first_sequence + rank div per_sequence"),
        offset=expr("first_offset + rank % per_sequence * group"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids`, plus `doc_ids` and `offsets` for the attention mask."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.selectExpr(
        "sequence_id",
        "flatten(pieces.ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
