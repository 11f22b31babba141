import random
import sys
import unicodedata

import pytest
from pyspark.sql.functions import col, concat, lit

from millrace.functions.text import (
    MOJIBAKE_MARKERS,
    digits_only,
    repair_mojibake,
    standardize,
)
from millrace.operators.rows import standardize_text_columns
from tests.odd_tables import to_mojibake
from tests.support import make_df


def apply_to_texts(spark, function, texts):
    df = make_df(spark, [(text,) for text in texts], text="string")
    return [result for (result,) in df.select(function(col("text"))).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        # The mojibake samples are synthetic.
        (
            repair_mojibake,
            {
                to_mojibake("Conceição"): "Conceição",
                to_mojibake(to_mojibake("é")): to_mojibake("é"),
                to_mojibake("5 €"): "5 €",
                "âncora": "âncora",
                "SÃO": "SÃO",
                to_mojibake("é") + " é": to_mojibake("é") + " é",
                to_mojibake("é") + "€": to_mojibake("é") + "€",
                to_mojibake("Ł"): to_mojibake("Ł"),
                to_mojibake("a\né\n"): "a\né\n",
                "": "",
                None: None,
            },
        ),
        (
            standardize,
            {
                to_mojibake("AÇÃO"): "acao",
                " Two  Words\n": " two  words\n",
                "é é": "e e",
                "ﬁ™": "fiTM",
                "１２ x": "12 x",
                "ßø": "",
                "": "",
                None: None,
            },
        ),
        (digits_only, {"001.002-03": "00100203", "none": "", None: None}),
    ],
)
def test_known_cases(spark, function, cases):
    assert apply_to_texts(spark, function, cases) == list(cases.values())


def test_standardize_matches_unicodedata_for_all_characters(spark):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        "€" + "X".join(characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    decomposed = (unicodedata.normalize("NFKD", text.lower()) for text in texts)
    assert apply_to_texts(spark, standardize, texts) == [
        "".join(c for c in text if ord(c) < 128) for text in decomposed
    ]


def test_fast_paths_match_full_normalization_for_all_latin1_pairs(spark):
    pairs = [chr(first) + chr(second) for first in range(256) for second in range(256)]

    def standardize_without_fast_paths(text):
        return standardize(concat(repair_mojibake(text), lit("€")))

    assert apply_to_texts(spark, standardize, pairs) == apply_to_texts(
        spark, standardize_without_fast_paths, pairs
    )


def test_repair_mojibake_decodes_only_valid_utf8_sequences(spark):
    rng = random.Random(1)
    lead_bytes = [
        0x41,
        0xC0,
        0xC1,
        0xC2,
        0xDF,
        0xE0,
        0xE2,
        0xED,
        0xEF,
        0xF0,
        0xF4,
        0xF5,
    ]
    trail_bytes = [0x7F, 0x80, 0x8F, 0x90, 0x9F, 0xA0, 0xBF]
    sequences = [
        rng.choice([b"", "é".encode()])
        + bytes([rng.choice(lead_bytes), *rng.choices(trail_bytes, k=rng.randrange(4))])
        for _ in range(3000)
    ]
    texts = [sequence.decode("latin-1") for sequence in sequences]
    for sequence, text, result in zip(
        sequences, texts, apply_to_texts(spark, repair_mojibake, texts)
    ):
        is_valid_utf8 = sequence.decode(errors="ignore").encode() == sequence
        assert result == (
            sequence.decode()
            if is_valid_utf8 and set(text) & set(MOJIBAKE_MARKERS)
            else text
        )


def test_standardize_processes_long_text_without_truncation(spark):
    assert apply_to_texts(spark, standardize, ["A" * 300_000 + to_mojibake("É")]) == [
        "a" * 300_000 + "e"
    ]


def test_only_text_columns_are_standardized(spark):
    df = make_df(
        spark, [(1, "ÁGUA", 2.5)], number="int", word="string", amount="double"
    )
    assert tuple(standardize_text_columns(df).first()) == (1, "agua", 2.5)
