"""Tests for sequence packing: knapsack and LP solvers against brute force and known optima, plus a token round trip."""

import itertools
import os
import random
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.errors import JobError
from millrace.llm.packing import assemble_sequences, pack_pieces
from millrace.llm.packing_plan import solve_knapsack, plan_packing, solve_packing_lp
from millrace.llm.recipe import TOKENIZER_FILE
from millrace.llm.tokens import CachingEncoder, tokenize_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    documents,
    make_numbered_documents,
    make_edge_case_rows,
    generate_prose,
    with_colliding_columns,
)
from tests.support import make_df, collect_sorted


def tokenizer_file(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_packed_sequences(histogram, capacity):
    patterns = plan_packing(histogram, capacity)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            sum(length * count for length, count in pattern.pieces.items()) <= capacity
        )
        packed_counts.update(
            {
                length: count * pattern.sequences
                for length, count in pattern.pieces.items()
            }
        )
    assert packed_counts == Counter(histogram)
    return sum(pattern.sequences for pattern in patterns)


@pytest.mark.parametrize("seed", range(10))
def test_knapsack_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = np.sort(rng.choice(np.arange(4, 30), 4, replace=False))
    prices = lengths * rng.uniform(0.8, 1.2, 4)
    candidates = np.array(list(itertools.product(range(11), repeat=4)))
    counts = solve_knapsack(lengths, prices, 41)
    assert counts @ lengths <= 41 and counts @ prices == pytest.approx(
        (candidates[candidates @ lengths <= 41] @ prices).max()
    )


@pytest.mark.parametrize("scale", [1, 10**9])
def test_lp_finds_optimum_on_first_fit_decreasing_worst_case(scale):
    histogram = {51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale}
    assert sum(solve_packing_lp(histogram, 100).values()) == pytest.approx(
        9 * scale, rel=0.02
    )
    assert count_packed_sequences(histogram, 100) == pytest.approx(9 * scale, rel=0.001)


def test_packs_varied_lengths_with_little_padding():
    rng = random.Random(0)
    lengths = [min(int(rng.lognormvariate(5, 1)) + 1, 1_024) for _ in range(20_000)]
    assert (
        count_packed_sequences(Counter(lengths), 1_024) <= sum(lengths) / 1_024 * 1.002
    )


@settings(deadline=None, database=None, max_examples=40)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 10**12), max_size=8))
def test_packs_each_piece_exactly_once_for_any_histogram(histogram):
    assert (
        count_packed_sequences(histogram, 50)
        <= 1 + 2 * sum(length * count for length, count in histogram.items()) / 50
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_caching_encoder_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr("millrace.llm.tokens._REMEMBERED_WORDS", 50)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    rng = random.Random(0)
    encoder = CachingEncoder(tokenizer)
    alphabet = [
        *map(chr, range(0x100)),
        *" \n" * 20,
        *"İſΣ́ K漢😀",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    for _ in range(20):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(90))) for _ in range(50)
        ] + EDGE_CASE_TEXTS[1:-1]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
        ] == expected


def test_edge_case_tokens_round_trip_through_packed_sequences(spark):
    texts = [
        "a " * 127,
        "a " * 128,
        *["hot text"] * 60,
        *(generate_prose(i, i) for i in range(100)),
    ]
    rows = make_edge_case_rows() + [
        (i, text, None, None, 0) for i, text in enumerate(texts)
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start // 128, start, tuple(ids[start : start + 128]))
            for start in range(0, len(ids), 128)
        )

    pieces_df = tokenize_into_pieces(
        with_colliding_columns(documents(spark, rows)),
        tokenizer_file(),
        1,
        max_tokens=128,
    )
    packed_df = pack_pieces(with_colliding_columns(pieces_df), capacity=128)
    sequences = dict(
        collect_sorted(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    actual = Counter()
    for row in packed_df.collect():
        ids = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert row.ids_crc32 == zlib.crc32(struct.pack(f"<{row.length}I", *ids))
        actual[row.doc_id, row.piece, row.start, tuple(ids)] += 1
    assert actual == expected
    sizes = [len(sequences[sequence_id]) for sequence_id in range(len(sequences))]
    assert max(sizes) == 128 and len(sizes) <= sum(sizes) // 128 + 2
    assert_passes_columns_through(packed_df, "length", "Offset")


@pytest.mark.parametrize("length", [0, 9, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(JobError, match="from 1 to 8"):
        pack_pieces(
            make_df(
                spark,
                [(1, 0, length, 0)],
                doc_id="long",
                piece="int",
                length="long",
                ids_crc32="long",
            ),
            8,
        )


def test_handles_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                make_numbered_documents(spark, []), tokenizer_file(), 1, 8
            ),
            8,
        ).collect()
        == []
    )
