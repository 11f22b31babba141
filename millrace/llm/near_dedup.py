"""Near deduplication: MinHash LSH generates candidates, odd sketches filter them, and exact Jaccard verifies links.

The pairs within a bucket are never fully materialized. There are three stages, each handling what the last left open:

1. Documents with identical shingle sets are linked to the first one, which becomes their representative.
2. Each bucket member is compared with the bucket's first member, the pivot. This resolves a cluster of near
   duplicates of any size in linear time.
3. If a bucket still has several components, members outside the largest one are compared with all members. If there
   are many, as when texts share boilerplate, shingle counts first prune those that cannot match.

Comparisons run in *tiles* of bounded size, which compare probe documents (`asks`) with target documents (`answers`).
Each tile is filtered on sketches alone, and texts are joined only for the documents that pass. A tile returns fewer
links than it has rows.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from millrace.llm.batches import sanitize_utf8, with_text_columns
from millrace.llm.columns import prefix_columns, document_key, restore_columns
from millrace.llm.components import connected_components
from millrace.llm.odd_sketch import SKETCH_COLUMNS, SketchScheme
from millrace.operators.joins import join_dimension, with_duplicate_key_totals
from millrace.operators.rows import first_per_key
from millrace.sources.scratch import materialize

# When sizing tiles, a document takes one slot per this many shingles, with a minimum of one slot.
_SHINGLES_PER_SLOT = 1_000
# Maximum size of the Bloom filter on candidate ids, in 64-bit words.
_BLOOM_FILTER_WORDS = 2**20


def _lookup_texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` for `ids`. A fixed-size Bloom filter drops most other texts before the shuffle."""
    word_index = pmod(xxhash64("doc_id"), lit(_BLOOM_FILTER_WORDS)).alias("word")
    bit_mask = expr("shiftleft(1L, hash(doc_id, 1)) | shiftleft(1L, hash(doc_id, 2))")
    bloom_filter = ids.groupBy(word_index).agg(bit_or(bit_mask).alias("set_bits"))
    prefiltered = (
        docs.select("*", word_index)
        .join(broadcast(bloom_filter), "word")
        .filter(bit_mask.bitwiseAND(col("set_bits")) == bit_mask)
    )
    return prefiltered.join(ids, "doc_id", "left_semi").select(
        "doc_id", sanitize_utf8().alias("text")
    )


def _assign_tiles(members: DataFrame, tile_side: int) -> DataFrame:
    """Partition each `group` into a grid, so each probe (`asker`) is paired with each member in exactly one `tile`."""
    slots = greatest(col("n_shingles") / _SHINGLES_PER_SLOT, lit(1))
    tile_fraction = least(slots / tile_side, lit(1))
    grids = members.groupBy("group").agg(
        ceil(F.sum(when(col("asker"), tile_fraction))).alias("rows"),
        ceil(F.sum(tile_fraction)).alias("columns"),
    )
    large_grids = materialize(grids.filter("columns > 1"))
    with_grid_size = join_dimension(
        members, large_grids, "group", spread_by="doc_id", how="left"
    ).fillna(1, ["rows", "columns"])
    doc_row, doc_column = (
        pmod(xxhash64("doc_id"), col(axis)) for axis in ("rows", "columns")
    )

    def make_tile_key(row: Column, column: Column) -> Column:
        return struct("group", row.alias("row"), column.alias("column"))

    row_tiles = transform(
        sequence(lit(0), col("columns") - 1),
        lambda column: make_tile_key(doc_row, column),
    )
    column_tiles = transform(
        sequence(lit(0), col("rows") - 1), lambda row: make_tile_key(row, doc_column)
    )
    with_tiles = with_grid_size.withColumn(
        "tile",
        explode(
            when(col("asker"), array_union(row_tiles, column_tiles)).otherwise(
                column_tiles
            )
        ),
    )
    is_probe = col("asker") & (col("tile.row") == doc_row)
    is_target = col("tile.column") == doc_column
    return with_tiles.select(
        "tile",
        "doc_id",
        "component",
        is_probe.alias("asks"),
        is_target.alias("answers"),
    )


def _find_links(
    tiles: DataFrame, sketches: DataFrame, texts: DataFrame, scheme: SketchScheme
) -> DataFrame:
    """Return the verified links between components within each tile."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        candidate_mask = scheme.plausible_pairs(tile)
        return tile.filter(candidate_mask.any(axis=0) | candidate_mask.any(axis=1))

    def verify_candidates(tile: pa.Table) -> pa.Table:
        links = list(scheme.confirmed_links(tile))
        return pa.table(
            [
                pa.array([link[endpoint] for link in links], pa.int64())
                for endpoint in (0, 1)
            ],
            ["one", "other"],
        )

    with_sketches = tiles.join(sketches.select("doc_id", "sketch"), "doc_id")
    candidates = with_sketches.groupBy("tile").applyInArrow(
        filter_candidates, with_sketches.schema
    )
    return (
        candidates.join(texts, "doc_id")
        .groupBy("tile")
        .applyInArrow(verify_candidates, "one long, other long")
    )


def _group_by_pivot(members: DataFrame) -> DataFrame:
    """Group bucket members by their `pivot`, which is the only probe in its group."""
    pivot_members = members.selectExpr(
        "pivot AS group", "doc_id", "n_shingles"
    ).distinct()
    return materialize(
        pivot_members.selectExpr("*", "doc_id AS component", "doc_id = group AS asker")
    )


def _find_unresolved_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return one group per bucket that may have more links. Only members outside its largest component are probes."""
    non_pivots = members.filter("group_rows > 2 AND doc_id != pivot").join(
        components, "doc_id", "left"
    )
    non_pivots = non_pivots.selectExpr(
        "bucket AS group",
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component",
    )
    non_pivots = materialize(non_pivots)
    component_sizes = non_pivots.groupBy("group", "component").count().groupBy("group")
    group_stats = component_sizes.agg(
        max_by("component", "count").alias("largest"),
        expr("sum(count) - max(count) AS askers"),
    )
    unresolved = join_dimension(
        non_pivots,
        materialize(group_stats.filter("askers > 0")),
        "group",
        spread_by="doc_id",
    )
    return materialize(
        unresolved.withColumn("asker", col("component") != col("largest"))
    )


def _count_exclusive_shingles(texts: DataFrame, scheme: SketchScheme) -> DataFrame:
    """Count the shingles found in all texts of a `component` and in no others, as `n_own`. Zero counts are omitted."""
    with_shingles = with_text_columns(
        texts, scheme.shingles, {"shingles": "array<long>"}
    )
    by_shingle = with_shingles.select(
        "component", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    shingle_stats = by_shingle.agg(
        F.min("component").alias("lowest"),
        F.max("component").alias("highest"),
        expr("count(*) AS n"),
    )
    exclusive_shingles = shingle_stats.filter("lowest = highest").groupBy(
        col("lowest").alias("component"), "n"
    )
    component_sizes = texts.groupBy("component").agg(expr("count(*) AS n"))
    return (
        exclusive_shingles.agg(expr("count(*) AS n_own"))
        .join(component_sizes, ["component", "n"])
        .drop("n")
    )


def prune_large_groups(
    members: DataFrame, texts: DataFrame, scheme: SketchScheme, most_askers: int
) -> DataFrame:
    """Prune comparisons that provably cannot match from groups with more than `most_askers` probes.

    At similarity t, both documents in a link share at least a fraction t of their shingles, and the smaller one at
    least 2t / (1 + t). A document with too many exclusive shingles for the first bound is dropped from its group.
    Every link includes a document that meets the second bound, so those documents replace the current probes in any
    group where there are fewer of them.
    """
    is_large_group = col("askers") > most_askers
    large_groups = members.filter(is_large_group)
    if large_groups.isEmpty():
        return members
    doc_components = materialize(large_groups.select("doc_id", "component").distinct())
    exclusive_counts = materialize(
        _count_exclusive_shingles(texts.join(doc_components, "doc_id"), scheme)
    )
    with_counts = join_dimension(
        large_groups, exclusive_counts, "component", spread_by="doc_id", how="left"
    ).fillna(0, "n_own")

    numerator, denominator = scheme.similarity.as_integer_ratio()
    size = col("n_shingles")
    max_overlap = col("n_shingles") - col("n_own")
    candidates = with_counts.filter(max_overlap * denominator >= size * numerator)
    candidates = materialize(
        candidates.withColumn(
            "close", max_overlap * (numerator + denominator) >= size * 2 * numerator
        )
    )
    group_counts = candidates.groupBy("group").agg(
        count_if("close").alias("n_close"), count_if("asker").alias("n_asking")
    )
    unresolved = materialize(group_counts.filter("n_close > 0 AND n_asking > 0"))
    remaining = join_dimension(candidates, unresolved, "group", spread_by="doc_id")
    remaining = remaining.withColumn(
        "asker", expr("if(n_close < n_asking, close, asker)")
    )
    return members.filter(~is_large_group).union(remaining.select(*members.columns))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-5,
    tile_side: int = 500,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected component) and `kept` per row.

    Two texts are linked if the Jaccard similarity of their word shingle sets, after ASCII lowercasing, is greater
    than or equal to `similarity`. A text shorter than `shingle_words` is one shingle. LSH banding and the sketch
    filter each miss a pair exactly at the threshold with probability at most `miss_rate`, and more similar pairs far
    less often. Comparisons are never capped: `tile_side`, roughly the number of documents per tile side, only bounds
    task memory. The only quadratic cost is comparing sketches in a bucket of many unlinked texts with almost no
    exclusive shingles.

    Null texts, texts with no words and rows with a null id are never linked and always kept; a null id gets a null
    component. Rows that share an id, including duplicate rows, are treated as one document and get the same result.
    Other columns are dropped, and empty input gives empty output.
    """
    scheme = SketchScheme.tuned(shingle_words, similarity, miss_rate)
    docs = docs.select(col("doc_id").cast("long"), "text")
    sketches = materialize(
        with_text_columns(docs, scheme.sketch, SKETCH_COLUMNS).drop("text")
    )
    linkable = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_matches = with_duplicate_key_totals(
        linkable, "digest", "min(doc_id) AS original", spread_by="doc_id"
    )
    representatives = materialize(
        first_per_key(linkable, ["digest"], ["doc_id"]).drop("digest")
    )

    postings = representatives.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    members = materialize(
        with_duplicate_key_totals(
            postings, "bucket", "min(doc_id) AS pivot", spread_by="doc_id"
        )
    )
    texts = materialize(_lookup_texts(docs, members.select("doc_id").distinct()))

    pivot_components = connected_components(
        _find_links(
            _assign_tiles(_group_by_pivot(members), tile_side),
            representatives,
            texts,
            scheme,
        )
    )
    unresolved = prune_large_groups(
        _find_unresolved_groups(members, pivot_components),
        texts,
        scheme,
        most_askers=tile_side,
    )
    remaining_links = _find_links(
        _assign_tiles(unresolved, tile_side), representatives, texts, scheme
    )
    components = connected_components(
        pivot_components.union(remaining_links).union(
            exact_matches.select("doc_id", "original")
        )
    )

    component_id = coalesce("component", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the rows of `docs` kept by `find_near_duplicates`, with all columns. Identical rows are deduplicated."""
    keyed = prefix_columns(docs, key=document_key(), id=col("doc_id").cast("long"))
    # Rows with a null id can only be identified by their text hash.
    keyed = keyed.withColumn(
        "document", struct("id", when(col("key.unnamed"), col("key.text_hash")))
    )
    dropped_keys = groups.filter("NOT kept").selectExpr(
        "struct(doc_id, bigint(NULL)) AS dropped"
    )
    deduplicated = first_per_key(keyed, ["document"], ["key"])
    return restore_columns(
        deduplicated.join(dropped_keys, col("document") == col("dropped"), "left_anti")
    )
