"""Plan sequence packing by solving bin packing on the length histogram, independent of the number of pieces.

A *configuration* is a multiset of lengths that fits in one sequence. The Gilmore-Gomory linear program determines
how often to use each one so that all pieces are covered by as few sequences as possible. There are too many
configurations to enumerate, so each iteration prices the lengths with multiplicative weights and solves a knapsack
problem for the highest-value configuration. The fractional solution is then rounded to integer sequence counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

# Piece lengths in descending order.
Configuration = tuple[int, ...]

_LENGTH_CLASSES = 128
# The solver covers the demand this many times and then scales down; more passes get closer to the LP optimum.
_PASSES = 24
# Decrease in the log price of a length each time its demand is covered.
_LEARNING_RATE = 0.15


@dataclass(frozen=True)
class PackingPattern:
    """A sequence layout: `pieces` maps length to piece count, and `sequences` is how many sequences use it."""

    pieces: Mapping[int, int]
    sequences: int


def _bucket_lengths(histogram: Mapping[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket adjacent lengths and return each bucket's maximum length, in ascending order, and its piece count."""
    buckets = np.array_split(
        np.array(sorted(histogram.items())), min(_LENGTH_CLASSES, len(histogram))
    )
    return np.array([bucket[-1, 0] for bucket in buckets]), np.array(
        [bucket[:, 1].sum() for bucket in buckets]
    )


def solve_knapsack(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack problem and return the count of each length. `lengths` must be ascending."""
    best_value = np.zeros(capacity + 1)
    for length, price in zip(lengths.tolist(), prices.tolist()):
        # Skip lengths dominated by shorter ones. Repeated doubling allows any number of copies.
        while length <= capacity and price > best_value[length]:
            np.maximum(
                best_value[length:],
                best_value[:-length] + price,
                out=best_value[length:],
            )
            length, price = 2 * length, 2 * price
    copies = np.zeros(len(lengths), dtype=int)
    free_space = capacity
    while num_candidates := np.searchsorted(lengths, free_space, side="right"):
        best_index = np.argmax(
            best_value[free_space - lengths[:num_candidates]] + prices[:num_candidates]
        )
        copies[best_index] += 1
        free_space -= lengths[best_index]
    return copies


def solve_packing_lp(
    histogram: Mapping[int, int], capacity: int
) -> dict[Configuration, float]:
    """Return fractional sequence counts per configuration that give every piece a slot of at least its length."""
    lengths, demand = _bucket_lengths(histogram)
    coverage = np.zeros(len(lengths))
    solution: Counter[Configuration] = Counter()
    while len(active := np.flatnonzero(coverage < _PASSES)):
        prices = lengths[active] * np.exp(-_LEARNING_RATE * coverage[active])
        copies = solve_knapsack(lengths[active], prices, capacity)
        gain = copies / demand[active]
        coverage[active] += gain / gain.max()
        solution[tuple(np.repeat(lengths[active], copies)[::-1].tolist())] += (
            1 / gain.max() / _PASSES
        )
    return solution


def _take_longest(
    remaining: np.ndarray, max_length: int, free_space: int, max_pieces: int
) -> list[int]:
    """Pop up to `max_pieces` pieces of at most `max_length` from `remaining` that fit `free_space`, longest first."""
    selected: list[int] = []
    while len(selected) < max_pieces and len(
        candidates := np.flatnonzero(remaining[: min(max_length, free_space) + 1])
    ):
        length = int(candidates[-1])
        copies = min(
            int(remaining[length]), free_space // length, max_pieces - len(selected)
        )
        remaining[length] -= copies
        free_space -= copies * length
        selected += [length] * copies
    return selected


def _best_fit(available: np.ndarray, configuration: Configuration) -> Counter[int]:
    """Select the longest pieces that fit each slot of one sequence. The last slot gets all remaining capacity."""
    remaining = available.copy()
    capacity = len(available) - 1
    selected = []
    for slot_length, copies in Counter(configuration[:-1]).items():
        selected += _take_longest(remaining, slot_length, slot_length * copies, copies)
    selected += _take_longest(remaining, capacity, capacity - sum(selected), capacity)
    if len(selected) > 2 and sum(selected) < capacity:
        # Try to swap the last two pieces for a pair that fills the sequence exactly.
        np.add.at(remaining, selected[-2:], 1)
        gap = capacity - sum(selected[:-2])
        shorter = np.arange(1, gap // 2 + 1)
        if len(
            exact_fits := shorter[
                (remaining[shorter] > (2 * shorter == gap))
                & (remaining[gap - shorter] > 0)
            ]
        ):
            selected[-2:] = [gap - int(exact_fits[-1]), int(exact_fits[-1])]
    return Counter(selected)


def _fill_sequences(
    available: np.ndarray, configuration: Configuration, num_sequences: int
) -> list[PackingPattern]:
    """Fill up to `num_sequences` sequences of a configuration, decrementing `available` (counts by length) in place."""
    patterns = []
    while num_sequences and (pieces := _best_fit(available, configuration)):
        repeats = min(
            num_sequences,
            *(int(available[length]) // copies for length, copies in pieces.items()),
        )
        available[list(pieces)] -= repeats * np.array(list(pieces.values()))
        patterns.append(PackingPattern(pieces, repeats))
        num_sequences -= repeats
    return patterns


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that hold exactly `histogram[length]` pieces of each length from 1 to `capacity`.

    Configurations are rounded longest first, carrying each fractional remainder over to the next. Leftover pieces
    are packed into additional sequences by best fit. Each pattern either completes a configuration or at least
    halves the remaining count of a length, so plan size scales with capacity rather than corpus size.
    """
    if not histogram:
        return []
    available = np.zeros(capacity + 1, dtype=np.int64)
    patterns = []
    carry = 0.5
    available[list(histogram)] = list(histogram.values())
    for configuration, fractional_count in sorted(
        solve_packing_lp(histogram, capacity).items(), reverse=True
    ):
        rounded_count, carry = divmod(carry + fractional_count, 1)
        patterns += _fill_sequences(available, configuration, int(rounded_count))
    return patterns + _fill_sequences(available, (), int(available.sum()))
