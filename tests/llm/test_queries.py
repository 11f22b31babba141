"""Tests for the corpus queries on the sample tables: SQL parity, held-out accuracy and output invariants."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from millrace.llm import queries, sql
from millrace.llm.tables import read_documents, read_labels
from tests.support import (
    assert_same_table,
    pairwise_auc,
    physical_plan,
    collect_sorted,
    run_sql,
)


def assert_matches_sql(result_df, query, data_dir):
    expected = run_sql(query, data_dir)
    assert_same_table(result_df.select(*expected.column_names), expected)


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    result_df = queries.document_languages(spark, sample_dir).join(
        read_documents(spark, sample_dir), "doc_id"
    )
    is_correct = [
        predicted == actual
        for predicted, actual in collect_sorted(
            result_df.filter("held_out"), "lang_pred", "lang"
        )
    ]
    assert len(is_correct) > 250 and np.mean(is_correct) >= 0.98


def test_exact_duplicates(spark, sample_dir):
    result_df = queries.exact_duplicates(spark, sample_dir)
    assert_matches_sql(result_df, sql.EXACT_DUPLICATES, sample_dir)
    assert "Python" not in physical_plan(result_df)


def test_shards_are_balanced_without_shuffling_text_column(spark, sample_dir):
    result_df = queries.balanced_shards(spark, sample_dir)
    shard_stats = collect_sorted(
        result_df.groupBy("shard").agg(
            F.sum("size"), F.max("size"), count("*") - F.max("slot")
        )
    )
    shard_ids, shard_sizes, max_doc_sizes, count_minus_max_slot = np.array(
        shard_stats
    ).T
    assert list(shard_ids) == list(range(16)) and set(count_minus_max_slot) == {1}
    assert np.abs(shard_sizes - shard_sizes.mean()).max() <= max_doc_sizes.max()
    plan = physical_plan(result_df)
    assert "Python" not in plan
    assert not any(
        "text#" in node for node in plan.split("\n\n") if ") Exchange\n" in node
    )


def test_rule_verdicts(spark, sample_dir):
    result_df = queries.rule_verdicts(spark, sample_dir)
    assert_matches_sql(result_df, sql.RULE_COUNTS, sample_dir)
    labelled_df = result_df.filter("NOT base_failed").join(
        read_labels(spark, sample_dir), "doc_id"
    )
    assert (
        np.mean(
            [
                kept == quality
                for kept, quality in collect_sorted(labelled_df, "kept", "quality")
            ]
        )
        >= 0.98
    )


def test_deduplicated_lines(spark, sample_dir):
    result_df = queries.deduplicated_lines(spark, sample_dir)
    expected = run_sql(sql.DEDUPLICATED_LINES, sample_dir).sort_by("doc_id").to_pylist()
    assert result_df.toArrow().sort_by("doc_id").to_pylist() == expected
    assert 0 < sum(bool(row["removed"]) for row in expected) < len(expected) / 2
    assert "Python" not in physical_plan(result_df)


def test_near_duplicates(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_dir), sql.NEAR_DUPLICATES, sample_dir
    )


def test_source_mix_meets_target_sizes(spark, sample_dir):
    result_df = queries.source_mix(spark, sample_dir)
    assert_matches_sql(result_df, sql.SOURCE_SIZES, sample_dir)
    source_stats_df = result_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.max("size")
    )
    source_sizes, targets, sampled_sizes, max_doc_sizes = np.array(
        collect_sorted(source_stats_df.drop("source"))
    ).T
    assert (
        targets.sum() == pytest.approx(1.5 * source_sizes.sum())
        and (targets <= 2 * source_sizes).all()
    )
    assert (np.abs(sampled_sizes - targets) <= max_doc_sizes / 2).all()


def test_quality_auc_and_accuracy_on_held_out_documents(spark, sample_dir):
    result_df = (
        queries.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(read_labels(spark, sample_dir), "doc_id")
    )
    quality, score, predicted = np.array(
        collect_sorted(result_df, "quality", "score", "predicted")
    ).T
    assert (
        pairwise_auc(quality, score) >= 0.97 and np.mean(quality == predicted) >= 0.96
    )


def test_packed_sequences_are_nearly_full(spark, sample_dir):
    pieces_df = queries.packed_pieces(spark, sample_dir)
    sequence_stats_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length"), F.max(col("offset") + col("length"))
    )
    _, token_counts, end_offsets = np.array(collect_sorted(sequence_stats_df)).T
    assert (
        (token_counts == end_offsets).all()
        and token_counts.max() <= 4_096
        and len(token_counts) <= token_counts.sum() // 4_096 + 2
    )
