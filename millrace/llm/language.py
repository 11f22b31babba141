"""Language identification with support for mixed-language texts.

A word is defined as a run of letters in one script. The script narrows the candidates to the languages that use it,
and each candidate is scored on the word's character n-grams. Viterbi decoding then finds the highest-scoring label
sequence, with a penalty for each language switch.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.errors import ModelError
from millrace.llm.batches import (
    CharacterBatch,
    Columns,
    broadcast,
    sanitize_utf8,
    expand_ranges,
    to_list_array,
    lengths_to_offsets,
    mark_run_starts,
    use_small_batches,
    with_text_columns,
)

UNDETERMINED = "und"

# Inclusive Unicode code point ranges of the major scripts. All other letters share one catch-all script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_OTHER_SCRIPT = len(SCRIPT_RANGES)
_SCRIPTS = _OTHER_SCRIPT + 1
_NO_LETTER, _COMBINING_MARK = -1, -2
# A language is a candidate for a script if at least this fraction of its letters are in that script.
_MIN_SCRIPT_SHARE = 0.02

_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BITS = 16
_NGRAM_BUCKETS = 2**_NGRAM_HASH_BITS
# Fibonacci hashing constant: the odd number closest to 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)
# Probability mass spread uniformly over all buckets, so unseen n-grams have nonzero probability.
_SMOOTHING = 0.01
# Per-word probability floor, which limits how much a single name or loanword can penalize a candidate.
_MIN_WORD_PROBABILITY = 0.002
_EXCLUDED_SCORE = -1e6

_RESULT_SCHEMA = {
    "lang_pred": "string",
    "score": "double",
    "spans": "array<struct<start: long, end: long, lang: string>>",
}


def _get_script_index(character: str) -> int:
    if not character.isalpha():
        return (
            _COMBINING_MARK
            if unicodedata.category(character).startswith("M")
            else _NO_LETTER
        )
    for script_index, ranges in enumerate(SCRIPT_RANGES.values()):
        if any(first <= ord(character) <= last for first, last in ranges):
            return script_index
    return _OTHER_SCRIPT


class _ScriptWords:
    """The words in a batch of texts, with each word's text index, start, length, script and character n-grams."""

    def __init__(self, texts: pa.Array):
        characters = CharacterBatch(texts)
        scripts = characters.mapped(_get_script_index, np.int8)
        if (is_combining := scripts == _COMBINING_MARK).any():
            scripts = scripts[
                np.maximum.accumulate(
                    np.where(is_combining, 0, np.arange(len(scripts)))
                )
            ]
        is_letter = scripts != _NO_LETTER
        run_starts = np.flatnonzero(mark_run_starts(scripts))
        word_starts = run_starts[is_letter[run_starts]]
        self.lengths = np.diff(run_starts, append=len(scripts))[is_letter[run_starts]]
        self.scripts = scripts[word_starts]
        self.counts = np.diff(np.searchsorted(word_starts, characters.offsets))
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.starts = word_starts - characters.offsets[self.owners] - 1
        self.first_letters = lengths_to_offsets(self.lengths)[:-1]
        self._letters = characters.mapped(
            lambda character: ord(character.lower()[0]), np.uint32
        )[is_letter]

    def grams(self) -> Iterator[np.ndarray]:
        """Yield, for each n, the hash bucket of the n-gram ending at each letter. Both word boundaries are encoded."""
        symbols = self._letters * np.uint32(2)
        symbols[self.first_letters + self.lengths - 1] += 1
        prefix_hashes = np.zeros_like(symbols)
        for length in range(1, _MAX_NGRAM_LENGTH + 1):
            hashes = (prefix_hashes + symbols) * _HASH_MULTIPLIER
            yield (hashes >> np.uint32(32 - _NGRAM_HASH_BITS)).astype(np.intp)
            prefix_hashes = np.roll(hashes ^ (hashes >> np.uint32(15)), 1)
            prefix_hashes[self.first_letters] = length << 24


def viterbi_decode(
    scores: np.ndarray, sequence_lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi labels for a batch of sequences. `scores` has one row per word and one column per label.

    Decoding is vectorized across sequences: words are reordered by position, longest sequence first, so each time
    step is one contiguous slice.
    """
    positions = expand_ranges(np.zeros_like(sequence_lengths), sequence_lengths)
    step_offsets = lengths_to_offsets(np.bincount(positions))
    packed_indices = step_offsets[positions] + np.repeat(
        np.argsort(np.argsort(-sequence_lengths)), sequence_lengths
    )
    path_scores = np.empty(scores.shape)
    path_scores[packed_indices] = scores
    bounds = step_offsets.tolist()
    transitions = [
        (slice(a, a + c - b), slice(b, c))
        for a, b, c in zip(bounds, bounds[1:], bounds[2:])
    ]

    for prev, curr in transitions:
        prev_scores = path_scores[prev]
        prev_scores -= prev_scores.max(axis=1, keepdims=True)
        path_scores[curr] += np.maximum(prev_scores, -penalty)

    labels = path_scores.argmax(axis=1)
    word_indices = np.arange(len(path_scores))
    keep_label = path_scores >= -penalty
    for prev, curr in reversed(transitions):
        np.copyto(
            labels[prev],
            labels[curr],
            where=keep_label[word_indices[prev], labels[curr]],
        )
    return labels[packed_indices]


@dataclass(frozen=True)
class LanguageModel:
    """N-gram bucket log probabilities and script usage for each language, most frequent language first."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray

    def _word_probabilities(
        self, words: _ScriptWords, candidates: np.ndarray
    ) -> np.ndarray:
        """Return a candidate-by-word probability matrix, with 0 where the candidate does not use the word's script."""
        log_likelihoods = np.zeros(
            (len(candidates), len(words.lengths)), dtype=np.float32
        )
        for buckets in words.grams():
            for row, language in zip(log_likelihoods, candidates):
                row += np.add.reduceat(
                    self.log_probabilities[language].take(buckets), words.first_letters
                )
        script_mask = self.uses_script[candidates][:, words.scripts]
        # N-grams of different lengths cover the same letters, so average their log likelihoods.
        log_likelihoods = np.where(
            script_mask, log_likelihoods / _MAX_NGRAM_LENGTH, np.finfo(np.float32).min
        )
        likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
        return (
            np.maximum(likelihoods / likelihoods.sum(axis=0), _MIN_WORD_PROBABILITY)
            * script_mask
        )

    def label(self, texts: pa.Array, switch_penalty: float) -> Columns:
        """Compute the output columns of `identify_languages` for a batch of texts."""
        words = _ScriptWords(texts)
        candidates = np.union1d(
            [0],
            np.flatnonzero(self.uses_script[:, np.unique(words.scripts)].any(axis=1)),
        )
        lang_codes = np.array(self.languages, dtype=object)[candidates]
        probabilities = self._word_probabilities(words, candidates)
        scores = np.log(
            probabilities,
            where=probabilities > 0,
            out=np.full(probabilities.shape, _EXCLUDED_SCORE),
        )
        labels = viterbi_decode(scores.T, words.counts, switch_penalty)

        text_lang_keys = words.owners * len(lang_codes) + labels
        letter_counts = np.bincount(
            text_lang_keys, words.lengths, len(texts) * len(lang_codes)
        ).reshape(len(texts), len(lang_codes))
        primary_lang = letter_counts.argmax(axis=1)
        total_letters = letter_counts.sum(axis=1)
        weighted_probs = (
            probabilities[primary_lang[words.owners], np.arange(len(labels))]
            * words.lengths
        )

        is_span_start = mark_run_starts(text_lang_keys)
        span_ends = (words.starts + words.lengths)[np.roll(is_span_start, -1)]
        spans = {
            "start": words.starts[is_span_start],
            "end": span_ends,
            "lang": pa.array(lang_codes[labels[is_span_start]], pa.string()),
        }
        span_counts = np.bincount(words.owners[is_span_start], minlength=len(texts))
        return {
            "lang_pred": pa.array(
                np.where(total_letters > 0, lang_codes[primary_lang], UNDETERMINED),
                pa.string(),
            ),
            "score": np.bincount(words.owners, weighted_probs, len(texts))
            / np.maximum(total_letters, 1),
            "spans": to_list_array(
                pa.record_batch(spans).to_struct_array(), span_counts
            ),
        }


def fit_language_model(examples: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit a model on the full text of all `examples`, using `lang` as the label column.

    Rows with a null `lang` or no letters are ignored, and duplicate rows each count. With no usable training data,
    the model predicts 'und' for every text. The model takes 256 KB per language regardless of corpus size. Because
    it is broadcast, more than `max_languages` distinct labels raise `ModelError`.
    """
    use_small_batches(examples.sparkSession)
    labelled = examples.filter("lang IS NOT NULL").select(
        "lang", sanitize_utf8().alias("text")
    )
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ModelError(f"the examples name more than {max_languages} languages")
    shape = (len(languages), _NGRAM_BUCKETS + _SCRIPTS)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(shape, dtype=np.int64)
        for batch in batches:
            labels = batch["lang"].dictionary_encode()
            for label_index, language in enumerate(labels.dictionary.to_pylist()):
                words = _ScriptWords(
                    batch["text"].filter(labels.indices.to_numpy() == label_index)
                )
                ngram_counts, script_counts = np.split(
                    partition_counts[languages.index(language)], [_NGRAM_BUCKETS]
                )
                ngram_counts += sum(
                    np.bincount(buckets, minlength=_NGRAM_BUCKETS)
                    for buckets in words.grams()
                )
                np.add.at(script_counts, words.scripts, words.lengths)
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partition_counts),
                "seen": partition_counts[partition_counts > 0],
            }
        )

    sparse_counts = (
        labelled.mapInArrow(count_features, "cell long, seen long")
        .groupBy("cell")
        .agg(F.sum("seen"))
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    nonzero_rows = [
        row
        for row in np.argsort(-counts.sum(axis=1), kind="stable")
        if counts[row].any()
    ]
    if not nonzero_rows:
        return LanguageModel(
            [UNDETERMINED],
            np.zeros((1, _NGRAM_BUCKETS), np.float32),
            np.zeros((1, _SCRIPTS), bool),
        )
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[nonzero_rows], [_NGRAM_BUCKETS])
    )
    log_probabilities = np.log(
        (1 - _SMOOTHING) * ngram_freqs + _SMOOTHING / _NGRAM_BUCKETS
    ).astype(np.float32)
    return LanguageModel(
        [languages[row] for row in nonzero_rows],
        log_probabilities,
        script_freqs >= _MIN_SCRIPT_SHARE,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add each document's primary language `lang_pred`, its `score` and the language `spans`, without a shuffle.

    Spans are zero-based, end-exclusive code point offsets. The primary language is the one whose spans contain the
    most letters, with ties broken by training frequency; the score is its mean probability over all letters.
    A language switch must improve the log probability by more than `switch_penalty`.

    Null texts and texts with no letters get 'und', score 0 and no spans. A text in scripts that no trained language
    uses gets the most frequent language with score 0. Texts are never truncated. Only `text` is read, so nulls in
    other columns and duplicate rows pass through. Empty input gives empty output.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    return with_text_columns(
        docs,
        lambda texts: broadcast_model.value.label(texts, switch_penalty),
        _RESULT_SCHEMA,
    )
