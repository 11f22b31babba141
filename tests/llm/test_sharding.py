"""Tests for sharding: size balance, contiguous slots, key ordering and output files."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from millrace.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_passes_columns_through,
    make_numbered_documents,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.support import collect_sorted

# Skewed input: a third of the rows share one text, and the rest are duplicate pairs of widely varying length.
TEXTS = [
    "hot" * 30 if i % 3 == 0 else f"{i // 3} " * (1 + i // 3 % 40) for i in range(9_000)
]


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.size == len((row.text or "").encode()) + 1
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_shards_are_balanced_despite_hot_key(spark):
    rows = assign_shards(make_numbered_documents(spark, TEXTS), shards=8).collect()
    sizes = [sum(row.size for row in shard) for shard in group_by_shard(rows).values()]
    assert sorted(row.doc_id for row in rows) == list(range(len(TEXTS)))
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.02)
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        TEXTS[0]
    ]


def test_shards_and_slots_follow_sort_key_regardless_of_partitioning(spark):
    docs_df = make_numbered_documents(
        spark, [None, "", "é", 'a "quoted"\n', *TEXTS[:600]]
    )
    rows = assign_shards(docs_df, shards=5, key=col("text")).collect()
    texts = [row.text for shard in group_by_shard(rows).values() for row in shard]
    assert texts[0] is None and texts[1:] == sorted(texts[1:])
    assert set(
        assign_shards(docs_df.repartition(7), shards=5, key=col("text")).collect()
    ) == set(rows)


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    sharded_df = assign_shards(make_edge_case_documents(spark), shards=16)
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    shards = group_by_shard(stored_df.collect())
    assert sum(map(len, shards.values())) == len(make_edge_case_rows()) and set(
        shards
    ) <= set(range(16))
    assert len(set(collect_sorted(stored_df.filter("doc_id = 3000"), "shard"))) == 1
    assert_passes_columns_through(stored_df, "size", "shard", "slot")


def test_handles_empty_input(spark):
    assert assign_shards(make_numbered_documents(spark, []), shards=4).collect() == []
