"""Batch computation of the text statistics used by the quality rules."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.batches import (
    CharacterBatch,
    Columns,
    WordBatch,
    mark_run_starts,
    mix_hash64,
)
from millrace.llm.columns import WHITE_SPACE

# Markup and table characters that are rare in prose.
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
# Proxy for function words, which lists and menus lack. They are this short in most space-delimited languages.
_SHORT_WORD_LENGTH = 3

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_short_words",
    "n_echoes",
)

# Model features, defined as (numerator, denominator) pairs of count columns.
LEXICAL_RATIOS = (
    ("n_words", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_letters", "word_chars"),
    ("n_capitals", "n_letters"),
    ("n_short_words", "n_words"),
    ("n_echoes", "n_words"),
)
REPETITION_RATIOS = (("n_dup_lines", "n_lines"), ("n_repeat_words", "n_words"))

_CHARACTER_CLASSES = _SPACE, _SYMBOL, _CAPITAL, _OTHER_LETTER, _OTHER = range(5)


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _CAPITAL if character.isupper() else _OTHER_LETTER
    return (
        _SPACE
        if character in WHITE_SPACE
        else _SYMBOL if character in SYMBOLS else _OTHER
    )


def _character_counts(texts: pa.Array) -> Columns:
    characters = CharacterBatch(texts)
    flat_indices = np.repeat(
        np.arange(len(texts)) * len(_CHARACTER_CLASSES), np.diff(characters.offsets)
    )
    flat_indices += characters.mapped(_classify_character, np.int8)
    class_counts = (
        np.bincount(flat_indices, minlength=len(texts) * len(_CHARACTER_CLASSES))
        .reshape(-1, len(_CHARACTER_CLASSES))
        .T
    )
    return {
        "word_chars": class_counts.sum(axis=0) - class_counts[_SPACE],
        "n_symbols": class_counts[_SYMBOL],
        "n_letters": class_counts[_CAPITAL] + class_counts[_OTHER_LETTER],
        "n_capitals": class_counts[_CAPITAL],
    }


def _line_counts(texts: pa.Array) -> Columns:
    nonblank_lines = [
        [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
        for text in texts.to_pylist()
    ]
    return {
        "n_lines": np.array([len(lines) for lines in nonblank_lines], dtype=np.int64),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in nonblank_lines], dtype=np.int64
        ),
    }


def _in_repeated_window(words: WordBatch) -> np.ndarray:
    """Return a mask of the words in any n-gram that occurs more than once in the same text."""
    ngrams, is_complete = words.windows(
        mix_hash64((words.owners << 32 | words.ids).astype(np.uint64)), REPEAT_WINDOW
    )
    starts = np.flatnonzero(is_complete)[np.argsort(ngrams[is_complete])]
    is_duplicate = ~mark_run_starts(ngrams[starts])
    repeated_starts = starts[is_duplicate | np.roll(is_duplicate, -1)]
    mask = np.zeros(len(ngrams), dtype=bool)
    mask[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask


def compute_rule_counts(texts: pa.Array, words: WordBatch) -> Columns:
    """Compute the `COUNT_COLUMNS` for each text.

    Characters are code points. Lines are split on line feeds, blank lines are ignored, and a line is a duplicate if
    it equals an earlier one. `n_repeat_words` counts words in repeated trigrams, including the first occurrence.
    `n_echoes` counts words that equal the preceding word.
    """
    is_short = pc.utf8_length(words.vocabulary).to_numpy() <= _SHORT_WORD_LENGTH
    return {
        "n_words": words.counts,
        "n_repeat_words": words.count_per_text(_in_repeated_window(words)),
        "n_short_words": words.count_per_text(is_short[words.ids]),
        "n_echoes": words.count_per_text(~mark_run_starts(words.owners, words.ids)),
        **_character_counts(texts),
        **_line_counts(texts),
    }


def compute_rule_ratios(
    counts: Columns, ratios: Sequence[tuple[str, str]]
) -> np.ndarray:
    """Compute the given `ratios`, each from 0 to 1, with one row per text. A zero denominator yields 0."""
    return np.column_stack(
        [
            np.asarray(counts[numer]) / np.maximum(counts[denom], 1)
            for numer, denom in ratios
        ]
    )
