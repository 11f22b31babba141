"""Helpers for processing text with NumPy in small Arrow batches, including character- and word-level batch views."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from millrace.llm.columns import prefix_columns, text_or_empty, restore_columns
from millrace.sources.schemas import Schema, to_ddl

Columns = Mapping[str, np.ndarray | pa.Array]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**21
# The odd integer closest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a limit.

    Arrays derived from a batch use about 30 times its size in memory. A text over the limit is not split.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package, using cloudpickle to include its code."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def sanitize_utf8(col_name: str = "text") -> Column:
    """Make text safe for Python: replace null with an empty string and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(text_or_empty(col_name))


def with_text_columns(
    docs: DataFrame, batch_func: Callable[[pa.Array], Columns], schema: Schema
) -> DataFrame:
    """Add the columns in `schema` by applying `batch_func` to batches of texts. Only the text column leaves the JVM."""
    use_small_batches(docs.sparkSession)

    @arrow_udf(to_ddl(schema))
    def process_batch(texts: pa.Array) -> pa.Array:
        columns = batch_func(texts)
        return pa.record_batch(
            {name: columns[name] for name in schema}
        ).to_struct_array()

    # Mark the UDF nondeterministic so that filtering on an output column doesn't evaluate it twice.
    result_df = prefix_columns(
        docs, found=process_batch.asNondeterministic()(sanitize_utf8())
    )
    return restore_columns(result_df, **{name: col("found")[name] for name in schema})


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to unsigned 64-bit integers so that each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive runs to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_run_start


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


class CharacterBatch:
    """The concatenated code points of a batch of texts, with a line feed before each text."""

    def __init__(self, texts: pa.Array):
        joined = "\n".join(["", *texts.to_pylist()])
        self.points = np.frombuffer(joined.encode("utf-32-le"), dtype="<u4")
        self.offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        self._alphabet = np.flatnonzero(np.bincount(self.points))

    def mapped(self, func: Callable[[str], int], dtype: type) -> np.ndarray:
        """Map `func` over all characters, calling it once per distinct character."""
        lookup_table = np.zeros(self._alphabet.max(initial=0) + 1, dtype=dtype)
        lookup_table[self._alphabet] = [
            func(chr(code_point)) for code_point in self._alphabet
        ]
        return lookup_table[self.points]


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, in order, each with a `vocabulary` index (`ids`) and a text index (`owners`)."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        word_lists = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.not_equal(word_lists.values, "")
        encoded = word_lists.values.filter(is_nonempty).dictionary_encode()
        text_idx = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_idx,
            np.bincount(text_idx, minlength=len(texts)),
        )

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return np.bincount(self.owners[mask], minlength=len(self.counts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]

    def windows(
        self, hashes: np.ndarray, window_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the `window_size`-word window starting at each word, and whether it fits in its text."""
        window_hashes = hashes.copy()
        is_complete = np.ones(len(hashes), dtype=bool)
        for offset in range(1, window_size):
            is_complete[:-offset] = self.owners[offset:] == self.owners[:-offset]
            is_complete[-offset:] = False
            window_hashes *= _HASH_MULTIPLIER
            window_hashes[:-offset] += hashes[offset:] * is_complete[:-offset]
        return mix_hash64(window_hashes), is_complete
