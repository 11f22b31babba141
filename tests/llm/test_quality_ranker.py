"""Tests for the pairwise quality classifier, evaluated on held-out documents."""

import numpy as np
import pytest

from millrace.llm.quality_ranker import (
    classify_quality,
    drop_rejected,
    fit_ranker,
    build_preference_pairs,
    with_strength,
)
from tests.llm.corpus import (
    assert_passes_columns_through,
    documents,
    junk,
    labels,
    make_numbered_documents,
    make_edge_case_rows,
    generate_prose,
    with_colliding_columns,
)
from tests.support import make_df, collect_sorted

TEXTS = [junk(i // 5) if i % 5 == 0 else generate_prose(i) for i in range(400)]
KNOWN_LABELS = [(i, int(i % 5 > 0)) for i in range(200)]


def test_drops_unlabelled_junk_and_scores_edge_case_rows(spark):
    rows = [
        (i, text, None, None, 0) for i, text in enumerate(TEXTS)
    ] + make_edge_case_rows()
    docs_df = with_colliding_columns(
        documents(
            spark, [*rows, (None, junk(0), None, None, 0), (1, junk(1), None, None, 0)]
        )
    )
    predictions_df = classify_quality(
        docs_df,
        labels(
            spark,
            [*KNOWN_LABELS[2:], (None, 0), (201, None), (202, 0), (202, 1), (-5, 0)],
        ),
    )
    scored_rows = predictions_df.collect()
    assert len(scored_rows) == len(rows) + 2
    assert all(
        0 <= row.score <= 1 and row.accepted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if row.doc_id in (1_000, 1_001)}) == 1
    assert len({row.score for row in scored_rows if row.doc_id == 3_000}) == 1

    accepted_df = drop_rejected(docs_df, predictions_df)
    accepted_texts = {text for (text,) in collect_sorted(accepted_df, "text")}
    assert accepted_texts & set(TEXTS) == {
        text for i, text in enumerate(TEXTS) if i % 5
    }
    assert generate_prose("unnamed") in accepted_texts
    assert_passes_columns_through(accepted_df)


def test_ranker_learns_preference_order_from_wording_alone(spark):
    grades = ["dull", "fair", "fine", "superb"]
    pairs = [
        (
            f"{generate_prose(n, 20)} {grades[n % 3 + 1]}",
            f"{generate_prose(-n, 20)} {grades[n % 3]}",
        )
        for n in range(1, 600)
    ]
    weights = fit_ranker(make_df(spark, pairs, preferred="string", other="string"))
    held_out_df = make_numbered_documents(
        spark, [f"{generate_prose('unseen', 20)} {grade}" for grade in grades]
    )
    strengths = [
        strength
        for _, strength in collect_sorted(
            with_strength(held_out_df, weights), "doc_id", "strength"
        )
    ]
    assert (np.diff(strengths) > 0).all()


def test_reject_share_rejects_lowest_scoring_fraction(spark):
    predictions_df = classify_quality(
        make_numbered_documents(spark, TEXTS),
        labels(spark, KNOWN_LABELS),
        reject_share=0.5,
    )
    accepted = [
        accepted for _, accepted in collect_sorted(predictions_df, "score", "accepted")
    ]
    assert accepted == sorted(accepted) and sum(accepted) == pytest.approx(200, abs=3)


def test_pairs_are_capped_and_prefer_high_quality_text(spark):
    pairs = collect_sorted(
        build_preference_pairs(
            make_numbered_documents(spark, TEXTS),
            labels(spark, KNOWN_LABELS),
            max_pairs=50,
        ),
        "preferred",
        "other",
    )
    assert len(pairs) == 50
    assert all(
        TEXTS.index(preferred) % 5 > 0 and TEXTS.index(rejected) % 5 == 0
        for preferred, rejected in pairs
    )


def test_accepts_all_documents_when_a_label_class_is_missing(spark):
    assert (
        collect_sorted(
            classify_quality(
                make_numbered_documents(spark, TEXTS[:3]), labels(spark, [(0, 0)])
            ),
            "accepted",
        )
        == [(True,)] * 3
    )
    assert (
        classify_quality(
            make_numbered_documents(spark, []), labels(spark, KNOWN_LABELS)
        ).collect()
        == []
    )
