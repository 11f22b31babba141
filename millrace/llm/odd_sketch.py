"""Shingling, MinHash LSH banding and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch is a bitmap in which each MinHash value flips one bit. Values shared by two texts cancel in the XOR of
their sketches, so the Hamming distance measures only their differences and is most precise at high similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from millrace.llm.batches import (
    Columns,
    WordBatch,
    expand_ranges,
    to_list_array,
    lengths_to_offsets,
    mark_run_starts,
    mix_hash64,
)

NUM_PERMUTATIONS = 256
SKETCH_BITS = 512
SKETCH_COLUMNS = {
    "n_shingles": "long",
    "digest": "binary",
    "buckets": "array<long>",
    "sketch": "binary",
}

_PERMUTATION_SEEDS = mix_hash64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64))


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the shingle count per text.

    ASCII letters are lowercased. A text shorter than `shingle_words` is one shingle; a text with no words has none.
    """
    words = WordBatch.of(pc.ascii_lower(texts))
    hashes, is_full_window = words.windows(words.hashes(), shingle_words)
    is_shingle = is_full_window | mark_run_starts(words.owners)
    hashes = hashes[is_shingle]
    text_indices = words.owners[is_shingle]
    for start, end in pairwise(lengths_to_offsets(np.bincount(text_indices)).tolist()):
        hashes[start:end].sort()
    distinct_mask = mark_run_starts(text_indices, hashes)
    return hashes[distinct_mask], np.bincount(
        text_indices[distinct_mask], minlength=len(texts)
    )


def _compute_minhashes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a signature of `NUM_PERMUTATIONS` MinHash values per text, each rehashed with its permutation's seed."""
    min_hashes = np.zeros((NUM_PERMUTATIONS, len(sizes)), dtype=np.uint64)
    nonempty = np.flatnonzero(sizes)
    starts = lengths_to_offsets(sizes)[nonempty]
    values = shingles.astype(np.uint32)
    permuted = np.empty_like(values)
    for row, multiplier in zip(
        min_hashes, _PERMUTATION_SEEDS.astype(np.uint32) | np.uint32(1)
    ):
        row[nonempty] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    return mix_hash64(min_hashes.T + _PERMUTATION_SEEDS)


def _build_odd_sketches(signatures: np.ndarray) -> list[bytes]:
    bit_indices = (signatures % np.uint64(SKETCH_BITS)).astype(
        np.int64
    ) + SKETCH_BITS * np.arange(len(signatures))[:, None]
    is_odd = (
        np.bincount(bit_indices.ravel(), minlength=len(signatures) * SKETCH_BITS) % 2
        == 1
    )
    return [
        bitmap.tobytes() for bitmap in np.packbits(is_odd).reshape(-1, SKETCH_BITS // 8)
    ]


def pairwise_hamming_distances(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the Hamming distance matrix, with one row per sketch in `left` and one column per sketch in `right`."""

    def to_uint64_words(sketches: pa.Array) -> np.ndarray:
        return (
            np.frombuffer(b"".join(sketches.to_pylist()), np.uint64)
            .reshape(-1, SKETCH_BITS // 64)
            .T
        )

    distances = np.zeros((len(left), len(right)), dtype=np.uint16)
    for left_words, right_words in zip(to_uint64_words(left), to_uint64_words(right)):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances


def _max_hamming_distance(similarity: float, miss_rate: float) -> int:
    """Return the Hamming distance that a pair at exactly `similarity` exceeds with probability at most `miss_rate`."""
    set_bit_fraction = np.arange(SKETCH_BITS + 1) / SKETCH_BITS
    conditional_pmf = (set_bit_fraction == 0).astype(float)
    distance_pmf = np.zeros(SKETCH_BITS + 1)
    for mismatches in range(NUM_PERMUTATIONS + 1):
        probability = (
            math.comb(NUM_PERMUTATIONS, mismatches)
            * (1 - similarity) ** mismatches
            * similarity ** (NUM_PERMUTATIONS - mismatches)
        )
        distance_pmf += probability * conditional_pmf
        # Each mismatched MinHash value flips two random bits, one per text.
        for _ in range(2):
            conditional_pmf = np.roll(
                conditional_pmf * (1 - set_bit_fraction), 1
            ) + np.roll(conditional_pmf * set_bit_fraction, -1)
    return int(np.searchsorted(np.cumsum(distance_pmf), 1 - miss_rate))


@dataclass(frozen=True)
class SketchScheme:
    """Parameters and methods for sketching texts, selecting candidate pairs and verifying links."""

    shingle_words: int
    similarity: Fraction
    bands: int
    band_samples: int
    most_differing_bits: int

    @classmethod
    def tuned(
        cls, shingle_words: int, similarity: float, miss_rate: float
    ) -> SketchScheme:
        """Pick the strictest banding and Hamming limit that each miss at most `miss_rate` of pairs at `similarity`."""
        if shingle_words < 1 or not 0 < similarity <= 1:
            raise ValueError(
                "shingles need a word, and the similarity must be above 0 and at most 1"
            )
        for rows_per_band in range(NUM_PERMUTATIONS, 0, -1):
            for num_bands in range(1, NUM_PERMUTATIONS // rows_per_band + 1):
                if (1 - similarity**rows_per_band) ** num_bands <= miss_rate:
                    max_distance = _max_hamming_distance(similarity, miss_rate)
                    return cls(
                        shingle_words,
                        Fraction(similarity).limit_denominator(10**6),
                        num_bands,
                        rows_per_band,
                        max_distance,
                    )
        raise ValueError(
            f"{NUM_PERMUTATIONS} samples cannot find a similarity of {similarity} that reliably"
        )

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute `SKETCH_COLUMNS` for each text: shingle set size and digest, LSH bucket per band, and odd sketch."""
        shingles, sizes = compute_shingle_sets(texts, self.shingle_words)
        signatures = _compute_minhashes(shingles, sizes)
        buckets = (
            signatures[:, : self.bands * self.band_samples]
            .reshape(-1, self.band_samples)
            .sum(axis=1)
        )
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(lengths_to_offsets(sizes).tolist())
        ]
        return {
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "buckets": to_list_array(
                buckets.view(np.int64), np.full(len(sizes), self.bands)
            ),
            "sketch": pa.array(_build_odd_sketches(signatures), pa.binary()),
        }

    def shingles(self, texts: pa.Array) -> Columns:
        """Return each text's full shingle set as the list column `shingles`."""
        hashes, sizes = compute_shingle_sets(texts, self.shingle_words)
        return {"shingles": to_list_array(hashes.view(np.int64), sizes)}

    def plausible_pairs(self, tile: pa.Table) -> np.ndarray:
        """Return a mask of probe (`asks`) and target (`answers`) pairs in different components with similar sketches."""
        is_probe, is_target, components = (
            tile[name].to_numpy() for name in ("asks", "answers", "component")
        )
        candidate_mask = np.zeros((len(tile), len(tile)), dtype=bool)
        candidate_mask[is_probe] = (
            pairwise_hamming_distances(tile["sketch"].filter(is_probe), tile["sketch"])
            <= self.most_differing_bits
        )
        return candidate_mask & is_target & (components[:, None] != components)

    def confirmed_links(self, tile: pa.Table) -> Iterator[tuple[int, int]]:
        """Verify candidates by exact Jaccard similarity and yield linked component pairs, skipping transitive links."""
        candidate_mask = self.plausible_pairs(tile)
        components = tile["component"].to_numpy().copy()
        hashes, sizes = compute_shingle_sets(
            tile["text"].combine_chunks(), self.shingle_words
        )
        offsets = lengths_to_offsets(sizes)
        shingle_ids = np.unique(hashes, return_inverse=True)[1]
        probe_by_shingle = np.full(len(shingle_ids), -1, dtype=np.int32)
        for probe in np.flatnonzero(candidate_mask.any(axis=1)):
            candidates = np.flatnonzero(
                candidate_mask[probe] & (components != components[probe]) & (sizes > 0)
            )
            probe_by_shingle[shingle_ids[offsets[probe] : offsets[probe + 1]]] = probe
            is_shared = (
                probe_by_shingle[
                    shingle_ids[expand_ranges(offsets[candidates], sizes[candidates])]
                ]
                == probe
            )
            intersection_sizes = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1]
            )
            union_sizes = sizes[probe] + sizes[candidates] - intersection_sizes
            matches = candidates[
                intersection_sizes * self.similarity.denominator
                >= union_sizes * self.similarity.numerator
            ]
            for matched_component in set(components[matches].tolist()):
                yield int(components[probe]), matched_component
                components[components == matched_component] = components[probe]
