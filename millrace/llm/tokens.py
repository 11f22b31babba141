"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator, Sequence
from itertools import filterfalse, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from millrace.llm.batches import (
    WordBatch,
    broadcast,
    sanitize_utf8,
    expand_ranges,
    to_list_array,
    lengths_to_offsets,
    use_small_batches,
)
from millrace.llm.columns import WHITE_SPACE

# Word cache limit: about 70 MB per Python worker.
_REMEMBERED_WORDS = 500_000
_WORDS_PER_CALL = 200
_ID_BYTES = 4
# Visible Latin-1 characters keep their byte length under Unicode composition and lowercasing.
_CACHEABLE_WORD = re.compile(r"[!-~\xa1-\xff]+")


class CachingEncoder:
    """A tokenizer wrapper that caches the token ids of frequent words.

    Per-word encoding gives the same ids only if whitespace just separates tokens; other tokenizers bypass the cache.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._known: dict[str, bytes] = {}
        probe = (
            "".join(f"{space}It's 12,5 café's{space * 2}(ok)." for space in WHITE_SPACE)
            + " "
        )
        self._by_word = self._encode([probe])[0] == b"".join(
            self._encode(probe.split())
        )
        vocabulary = tokenizer.get_vocab()
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        self._widths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int32)
        self._widths[list(vocabulary.values())] = [
            len(token.removesuffix(word_suffix)) for token in vocabulary
        ]

    def _encode(self, texts: Sequence[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("i", encoding.ids).tobytes() for encoding in encodings]

    def _encode_together(self, words: Sequence[str]) -> list[bytes]:
        """Encode words as one text at half the cost, or separately if token and word byte offsets do not align."""
        (ids,) = self._encode([" ".join(words)])
        token_offsets = lengths_to_offsets(self._widths[np.frombuffer(ids, np.int32)])
        word_offsets = lengths_to_offsets([len(word.encode()) for word in words])
        split_indices = np.searchsorted(token_offsets, word_offsets)
        if (
            token_offsets[-1] != word_offsets[-1]
            or (token_offsets[split_indices] != word_offsets).any()
        ):
            return self._encode(words)
        return [
            ids[start:end]
            for start, end in pairwise((split_indices * _ID_BYTES).tolist())
        ]

    def _learn(self, words: Sequence[str]) -> None:
        latin1_words, other_words = [], []
        for word in words:
            (latin1_words if _CACHEABLE_WORD.fullmatch(word) else other_words).append(
                word
            )
        self._known.update(zip(other_words, self._encode(other_words)))
        for start in range(0, len(latin1_words), _WORDS_PER_CALL):
            batch = latin1_words[start : start + _WORDS_PER_CALL]
            self._known.update(zip(batch, self._encode_together(batch)))

    def _look_up(self, words: Sequence[str]) -> list[bytes]:
        if len(self._known) > _REMEMBERED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the frequent ones.
            self._known = dict(islice(self._known.items(), _REMEMBERED_WORDS // 2))
        self._learn(list(filterfalse(self._known.__contains__, words)))
        return list(map(self._known.__getitem__, words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and their offsets: the start of each text, then the end of the last."""
        if not self._by_word:
            ids, counts = _concat_token_ids(self._encode(texts.to_pylist()))
            return ids, lengths_to_offsets(counts)
        words = WordBatch.of(texts)
        ids, counts = _concat_token_ids(
            self._look_up(words.vocabulary.to_numpy(zero_copy_only=False).tolist())
        )
        starts = lengths_to_offsets(counts)[words.ids]
        lengths = counts[words.ids]
        return (
            ids[expand_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[lengths_to_offsets(words.counts)],
        )


def _concat_token_ids(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.frombuffer(b"".join(encoded), np.int32),
        np.fromiter(map(len, encoded), np.int64) // _ID_BYTES,
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, max_tokens: int
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split it into pieces of `max_tokens`; the last may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, `ids` and `ids_crc32`,
    a checksum of the ids as little-endian 32-bit integers. `tokenizer_file` is in the `tokenizers` library's format;
    it is loaded on the driver and broadcast.

    A null or empty text yields only `eos_id`, and long texts are never truncated. Null document ids are preserved,
    and rows are not deduplicated. Other columns are dropped, and empty input returns no rows.
    """
    if max_tokens < 1:
        raise ValueError("a piece needs room for at least one token")
    use_small_batches(docs.sparkSession)
    # Python workers reuse broadcast values, so the word cache persists across tasks.
    encoder = broadcast(
        docs.sparkSession, CachingEncoder(Tokenizer.from_file(tokenizer_file))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in batches:
            ids, offsets = encoder.value.encode(batch["text"])
            ids, sizes = (
                np.insert(ids, offsets[1:], eos_id).astype("<i4", copy=False),
                np.diff(offsets) + 1,
            )
            counts = -(-sizes // max_tokens)
            doc_idx = np.repeat(np.arange(len(sizes)), counts)
            piece_idx = expand_ranges(np.zeros_like(counts), counts)
            lengths = np.minimum(sizes[doc_idx] - piece_idx * max_tokens, max_tokens)
            checksums = [
                zlib.crc32(ids[start:end])
                for start, end in pairwise(lengths_to_offsets(lengths))
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_tokens,
                    "length": lengths,
                    "ids": to_list_array(ids, lengths),
                    "ids_crc32": pa.array(checksums, pa.int64()),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8().alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids array<int>, ids_crc32 long",
    )
