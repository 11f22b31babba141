"""Tests for rule counts against a reference implementation, and for the isolation forest on held-out labels."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.batches import WordBatch
from millrace.llm.isolation_forest import IsolationForest, mean_path_length
from millrace.llm.quality_rules import apply_quality_rules
from millrace.llm.rule_statistics import compute_rule_counts
from tests.llm.corpus import (
    junk,
    labels,
    make_numbered_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.support import collect_sorted

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("aaé😀#  \n\n\r\v\x1c ", max_size=40), min_size=1, max_size=6))
def test_rule_counts_match_reference(texts):
    counts = compute_rule_counts(pa.array(texts), WordBatch.of(pa.array(texts)))
    assert list(zip(*(counts[name] for name in BASE_COUNTS))) == [
        reference_quality_counts(text) for text in texts
    ]


def test_isolation_forest_scores_outliers_higher():
    points = np.random.default_rng(0).normal(size=(2_000, 3)) * [1, 1, 0]
    forest = IsolationForest(points, trees=100, tree_points=256, seed=0)
    centre_score, edge_score, outlier_score = forest.anomaly(
        np.array([[0.0, 0, 0], [2, 0, 0], [5, -5, 0]])
    )
    assert centre_score < 0.45 < edge_score < 0.65 < outlier_score
    assert (mean_path_length(1), mean_path_length(2)) == (0, 1) and mean_path_length(
        256
    ) == pytest.approx(10.25, 1e-3)


def test_rejects_unlabelled_junk_and_keeps_prose(spark):
    texts = [
        junk(i // 9, 120) if i % 9 == 0 else generate_prose(i, 120) for i in range(900)
    ]
    known_labels = [(doc_id, int(doc_id % 9 > 0)) for doc_id in range(450)] + [
        (None, 0),
        (500, None),
        (501, 0),
        (501, 1),
    ]
    kept_by_id = dict(
        collect_sorted(
            apply_quality_rules(
                make_numbered_documents(spark, texts), labels(spark, known_labels)
            ),
            "doc_id",
            "kept",
        )
    )
    assert (
        np.mean([kept_by_id[doc_id] for doc_id in range(450, 900) if doc_id % 9])
        >= 0.98
    )
    assert np.mean([kept_by_id[doc_id] for doc_id in range(450, 900, 9)]) <= 0.1


def test_applies_only_base_rules_to_edge_case_rows_without_labels(spark):
    result_df = apply_quality_rules(make_edge_case_documents(spark), labels(spark, []))
    expected = []
    for doc_id, text, *_ in make_edge_case_rows():
        counts = reference_quality_counts(text)
        failed = counts[0] < 50 or 2 * counts[4] > counts[0]
        expected.append((doc_id, *counts, failed, not failed))
    assert Counter(
        collect_sorted(result_df, "doc_id", *BASE_COUNTS, "base_failed", "kept")
    ) == Counter(expected)


@pytest.mark.parametrize("rows", [0, 1, 5])
def test_handles_empty_input_and_identical_documents(spark, rows):
    result_df = apply_quality_rules(
        make_numbered_documents(spark, [generate_prose(0)] * rows),
        labels(spark, [(0, 1), (1, 0)]),
    )
    assert (
        collect_sorted(result_df, "anomaly", "kept")
        == [(pytest.approx(0.5), True)] * rows
    )
