"""Read records from text files of any size block by block, even when values contain the record separator.

Spark splits a file into *fragments* at every separator, but a task cannot know whether its block starts inside quotes.
A first pass therefore computes each fragment's *state transition* (the `effect` column) for both cases: whether it
ends inside quotes, and how it changes the nesting depth. Nearly all fragments are complete records and leave the state
unchanged. Composing the remaining transitions, first across blocks and then within each block, identifies the
fragments that belong to the same record; only those are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    raise_error,
    sequence,
    sort_array,
    struct,
    when,
)

from millrace.errors import SourceError
from millrace.session import using_settings
from millrace.sources.scratch import materialize

_BLOCK_KEYS = ["file", "block"]
_FRAGMENT_KEYS = ["file", "number"]
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def transition_result(ends_in_quotes: Column, depth_change: Column) -> Column:
    """Build the result for one entry state. A transition is an array of two: starting outside and inside quotes."""
    return struct(
        ends_in_quotes.cast("int").alias("inside"),
        depth_change.cast("long").alias("depth"),
    )


def raise_parse_error(reason: str) -> Column:
    """Return an expression that fails the read with the row's `file` and the given reason."""
    return raise_error(concat("file", lit(f": {reason}")))


def _compose_transitions(transitions: Column) -> Column:
    """Compose the state transitions of consecutive fragments into one."""

    def apply_transition(state: Column, transition: Column) -> Column:
        step = transition["effect"][state["inside"]]
        return transition_result(step["inside"], state["depth"] + step["depth"])

    return array(
        *(
            aggregate(
                transitions, transition_result(lit(in_quotes), lit(0)), apply_transition
            )
            for in_quotes in (0, 1)
        )
    )


def _with_entry_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute each row's entry state (`inside`, `depth`) from the first row's state and the preceding transitions.

    A transition preserves, flips or resets the quote state, so only the flips since the last reset matter.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    from_outside = col("effect")[0]["inside"]
    from_inside = col("effect")[1]["inside"]

    def prefix_sum(value: Column) -> Column:
        return coalesce(F.sum(value).over(preceding), lit(0))

    last_reset = F.last(
        when(from_outside == from_inside, from_outside + col("flips")), ignorenulls=True
    ).over(preceding)
    return (
        df.withColumn("flips", prefix_sum((from_outside > from_inside).cast("int")))
        .withColumn(
            "inside", ((coalesce(last_reset, "inside") + col("flips")) % 2).cast("int")
        )
        .withColumn("depth", col("depth") + prefix_sum(expr("effect[inside].depth")))
    )


def _find_record_spans(blocks: DataFrame, offsets: DataFrame) -> DataFrame:
    """Find the `first` and `last` fragment of each multi-fragment record; `last` is null if it is unterminated."""
    composed = blocks.select(
        *_BLOCK_KEYS, _compose_transitions(col("marks")).alias("effect")
    ).join(offsets, _BLOCK_KEYS)
    composed = composed.withColumns({"inside": lit(0), "depth": lit(0)})
    entry_states = _with_entry_state(
        composed, Window.partitionBy("file").orderBy("block")
    ).drop("effect")
    transitions = (
        blocks.select(*_BLOCK_KEYS, inline("marks"))
        .join(entry_states, _BLOCK_KEYS)
        .withColumn("first", expr("id + shift"))
    )

    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy("first")
    file_window = Window.partitionBy("file").orderBy("first")
    boundaries = (
        _with_entry_state(transitions, block_window)
        .filter("(depth > 0) != (depth + effect[inside].depth > 0)")
        .withColumns(
            {"opens": col("depth") <= 0, "before": lag("first").over(block_window)}
        )
        .withColumn("last", lead("first").over(block_window))
    )
    # At most two record boundaries per block have their matching boundary in another block.
    cross_block = boundaries.filter("if(opens, last, before) IS NULL").withColumn(
        "last", lead("first").over(file_window)
    )
    return (
        boundaries.filter("last IS NOT NULL")
        .union(cross_block)
        .filter("opens")
        .select("file", "first", "last")
    )


def _summarize_blocks(
    fragments: DataFrame, with_transition: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row per file block, with its fragments' non-identity transitions collected in `marks`."""
    identity = array(
        *(transition_result(lit(in_quotes), lit(0)) for in_quotes in (0, 1))
    )
    transition = when(col("effect") != identity, struct("id", "effect"))
    return materialize(
        with_transition(fragments)
        .groupBy(*_BLOCK_KEYS, "file_size")
        .agg(
            sort_array(collect_list(transition)).alias("marks"),
            expr("min(id) AS first_id"),
            expr("count(*) AS pieces"),
            expr("sum(octet_length(text)) AS bytes"),
            expr("min_by(text, id) FILTER (WHERE block = 0) AS opening"),
        )
    )


def _assemble_records(
    fragments: DataFrame, blocks: DataFrame, separator: str
) -> DataFrame:
    offset_expr = "sum(pieces) OVER (PARTITION BY file ORDER BY block) - pieces - first_id + 1 AS shift"
    offsets = materialize(blocks.selectExpr(*_BLOCK_KEYS, offset_expr))
    numbered = fragments.join(offsets, _BLOCK_KEYS).selectExpr(
        "file", "id + shift AS number", "text"
    )
    if blocks.filter("size(marks) > 0").isEmpty():
        return numbered
    last = coalesce("last", raise_parse_error("a quote or a bracket is never closed"))
    fragment_numbers = explode(sequence("first", last)).alias("number")
    span_fragments = materialize(
        _find_record_spans(blocks, offsets).select("file", "first", fragment_numbers)
    )
    text = array_join(
        sort_array(collect_list(struct("number", "text")))["text"], separator
    )
    reassembled = (
        numbered.join(span_fragments, _FRAGMENT_KEYS).groupBy("file", "first").agg(text)
    )
    return numbered.join(span_fragments, _FRAGMENT_KEYS, "left_anti").union(reassembled)


def _require_nonempty_files(input_files: list[str], file_stats: DataFrame) -> None:
    if not input_files:
        raise SourceError("there is no file")
    if file_stats.count() < len(input_files):
        nonempty_paths = {
            unquote(urlparse(file).path)
            for (file,) in file_stats.select("file").collect()
        }
        raise SourceError(
            f"{min(file for file in input_files if unquote(urlparse(file).path) not in nonempty_paths)} is empty"
        )


def pin_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep file splits identical across passes within this context, even if executors are added or removed.

    The setting is session-wide, so concurrent reads must share a single enclosing context.
    """
    min_partitions = (
        spark.conf.get(_MIN_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    return using_settings(spark, {_MIN_PARTITIONS_KEY: min_partitions})


def read_records(
    spark: SparkSession,
    path: str,
    separator: str,
    with_transition: Callable[[DataFrame], DataFrame],
    parse: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Eagerly parse all files at `path` into a scratch table, so errors are raised before the result is used.

    `with_transition` adds the `effect` column to fragments of `text`; null means no state change. `parse` receives
    the records (`file`, `text` and the 1-based `number` of their first fragment) and per-file statistics (`file`,
    `file_size`, the first fragment in `opening`, the fragment count in `pieces` and their total size in `bytes`).
    Byte order marks are stripped, and an empty file raises an error.
    """
    with pin_file_splits(spark):
        fragments = spark.read.text(path, lineSep=separator).selectExpr(
            "value AS text",
            "_metadata.file_path AS file",
            "_metadata.file_size",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS id",
        )
        blocks = _summarize_blocks(fragments, with_transition)
        file_aggs = (
            "max(opening) AS opening",
            "sum(pieces) AS pieces",
            "sum(bytes) AS bytes",
        )
        file_stats = materialize(
            blocks.groupBy("file", "file_size").agg(*map(expr, file_aggs))
        )
        _require_nonempty_files(fragments.inputFiles(), file_stats)
        return materialize(
            parse(_assemble_records(fragments, blocks, separator), file_stats)
        )
