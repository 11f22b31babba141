"""Exact deduplication that resolves heavy hitters before the shuffle to avoid skew.

A Misra-Gries summary finds every digest that may exceed a given fraction of the rows. An exact count removes the
false positives and picks the id to keep for each digest. These heavy hitters are broadcast, so duplicates of a
frequent text are resolved map-side and only digests below the threshold are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    regexp_replace,
    sha2,
    unhex,
)

from millrace.llm.columns import (
    prefix_columns,
    document_key,
    text_or_empty,
    restore_columns,
)
from millrace.operators.rows import first_per_key
from millrace.sources.scratch import materialize

# A single task merges the per-partition summaries, so their number must not grow with the table.
_MAX_SUMMARIES = 4_096


def text_digest() -> Column:
    """Return the 32-byte SHA-256 of `text` with whitespace runs collapsed to one space. Null is treated as empty."""
    # Skip single spaces: they make up nearly all whitespace runs and need no replacement.
    normalized = regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " ")
    return unhex(sha2(normalized, 256))


def find_frequent_digests(digests: DataFrame, heavy_share: float) -> DataFrame:
    """Return `digest`, `keep_id` and `group_size` for duplicate digests found in more than `heavy_share` of the rows.

    The result has fewer than 1 / `heavy_share` rows. `freqItems` is Spark's mergeable Misra-Gries summary; it keeps
    1 / `heavy_share` counters.
    """
    summary = (
        digests.select(F.hex("digest").alias("item"))
        .coalesce(_MAX_SUMMARIES)
        .freqItems(["item"], heavy_share)
    )
    candidates = summary.select(explode("item_freqItems").alias("item")).select(
        unhex("item").alias("digest")
    )
    candidate_groups = _find_duplicate_groups(
        digests.join(broadcast(candidates), "digest", "left_semi")
    )
    return materialize(
        candidate_groups.filter(col("group_size") > heavy_share * digests.count())
    )


def _find_duplicate_groups(digests: DataFrame) -> DataFrame:
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return groups.filter("group_size > 1")


def _materialize_digests(docs: DataFrame) -> DataFrame:
    return materialize(docs.select("doc_id", text_digest().alias("digest")))


def find_exact_duplicates(docs: DataFrame, heavy_share: float = 0.001) -> DataFrame:
    """Return `doc_id`, the duplicate group's `keep_id` and `group_size`, `kept` and `text_sha256` for each row.

    Texts are duplicates if they differ only in the type and length of their whitespace runs; null equals empty.
    The smallest id in each group is kept, and a null id only if the group has no other. Duplicate rows each count
    towards the group size and get the same result. Other columns are dropped, and empty input gives empty output.
    `heavy_share` must be at least 0.0001 and only controls which digests are broadcast rather than shuffled.
    """
    digests = _materialize_digests(docs)
    heavy_hitters = broadcast(find_frequent_digests(digests, heavy_share))
    infrequent = digests.join(heavy_hitters, "digest", "left_anti")
    # Materializing the groups makes both sides of the join plain shuffles, so Spark can split skewed partitions.
    with_groups = digests.join(heavy_hitters, "digest").unionByName(
        infrequent.join(
            materialize(_find_duplicate_groups(infrequent)), "digest", "left"
        )
    )
    keep_id = coalesce("keep_id", "doc_id")
    return with_groups.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, heavy_share: float = 0.001) -> DataFrame:
    """Keep one row, with all its columns, per `find_exact_duplicates` group. Identical rows are deduplicated too."""
    heavy_hitters = broadcast(
        find_frequent_digests(_materialize_digests(docs), heavy_share)
    )
    joined = prefix_columns(docs, key=document_key(), digest=text_digest()).join(
        heavy_hitters, "digest", "left"
    )
    return restore_columns(
        first_per_key(
            joined.filter("keep_id IS NULL OR keep_id = key.doc_id"),
            ["digest"],
            ["key"],
        )
    )
