"""Tests for language identification using synthetic languages."""

import itertools
import random

import numpy as np
import pytest

from millrace.errors import ModelError
from millrace.llm.language import viterbi_decode, fit_language_model, identify_languages
from tests.llm.corpus import (
    assert_passes_columns_through,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.support import physical_plan, collect_sorted

SYLLABLES = {
    "soft": "la le li mo mu na ne sa se vi".split(),
    "hard": "kr st tz pf sch ung ach eck orb itt".split(),
    "cyrillic": "ба ве ги до жу за ки ло".split(),
    "devanagari": "का कि की कु के नो मा ति".split(),
}


def generate_text(language, num_words, seed=0):
    rng = random.Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (0, generate_text(language, 60, seed), language, None, 0)
        for language in SYLLABLES
        for seed in range(1, 9)
    ]
    invalid_rows = [
        (1, "123", "digits", None, 0),
        (2, None, "nothing", None, 0),
        (3, generate_text("hard", 9), None, None, 0),
    ]
    return fit_language_model(
        documents(
            spark,
            [*rows, (4, generate_text("soft", 900), "soft", None, 0), *invalid_rows],
        )
    )


def collect_language_predictions(spark, model, texts, **options):
    return (
        identify_languages(make_numbered_documents(spark, texts), model, **options)
        .orderBy("doc_id")
        .collect()
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 7, 1, 7, 5])
    scores = rng.normal(size=(lengths.sum(), 3)) * 2
    decoded = viterbi_decode(scores, lengths, penalty=1.5)
    for doc_scores, labels in zip(
        *(np.split(array, np.cumsum(lengths)[:-1]) for array in (scores, decoded))
    ):

        def score_path(path):
            return sum(
                row[label] for row, label in zip(doc_scores, path)
            ) - 1.5 * np.count_nonzero(np.diff(path))

        assert tuple(labels) == max(
            itertools.product(range(3), repeat=len(doc_scores)), key=score_path
        )


def test_fit_ignores_rows_without_label_or_letters(model):
    assert model.languages[0] == "soft" and set(model.languages) == set(SYLLABLES)


def test_splits_mixed_text_into_language_spans(spark, model):
    segments = [
        ("soft", 30),
        ("hard", 12),
        ("cyrillic", 1),
        ("devanagari", 4),
        ("soft", 8),
    ]
    text = (
        "😀 "
        + ". ".join(generate_text(*segment).capitalize() for segment in segments)
        + " 42"
    )
    (row,) = collect_language_predictions(spark, model, [text])
    assert [(span.lang, text[span.start : span.end].lower()) for span in row.spans] == [
        (language, generate_text(language, num_words))
        for language, num_words in segments
    ]
    assert row.lang_pred == "soft" and 0.5 < row.score < 0.8


def test_switch_penalty_controls_single_word_spans(spark, model):
    text = f"{generate_text('soft', 9)} krungpf {generate_text('soft', 9, seed=99)}"
    assert len(collect_language_predictions(spark, model, [text])[0].spans) == 1
    assert (
        len(
            collect_language_predictions(spark, model, [text], switch_penalty=1.0)[
                0
            ].spans
        )
        == 3
    )


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_zero(
    spark, model
):
    rows = collect_language_predictions(
        spark, model, [None, "", "12 + 3 😀 ́", "漢字 ΟΔΟΣ"]
    )
    assert [(row.lang_pred, row.score, len(row.spans)) for row in rows] == [
        ("und", 0, 0)
    ] * 3 + [("soft", 0, 1)]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    result_df = identify_languages(
        make_edge_case_documents(spark),
        fit_language_model(make_edge_case_documents(spark)),
    )
    rows = result_df.collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(
        row.lang_pred == ("xx" if any(map(str.isalpha, row.text or "")) else "und")
        for row in rows
    )
    longest = max(rows, key=lambda row: len(row.text or ""))
    assert longest.spans[-1].end == len(longest.text) - 1
    assert_passes_columns_through(result_df, "score", "spans")


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert collect_language_predictions(spark, model, []) == []
    empty_model = fit_language_model(make_numbered_documents(spark, []))
    assert collect_sorted(
        identify_languages(make_numbered_documents(spark, ["some words"]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def test_language_filter_does_not_evaluate_udf_twice(spark, model):
    filtered_df = identify_languages(
        make_numbered_documents(spark, ["la"]), model
    ).filter("lang_pred = 'soft'")
    assert physical_plan(filtered_df).count(") ArrowEvalPython") == 1


def test_rejects_too_many_languages(spark):
    with pytest.raises(ModelError, match="more than 2"):
        fit_language_model(
            documents(spark, [(0, "text", language, None, 0) for language in "abc"]),
            max_languages=2,
        )
