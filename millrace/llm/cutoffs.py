"""Accept/reject threshold selection from a single histogram of all rows' scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, greatest, least, lit

# Clamp bin indices to this distance from 0 to bound the histogram's size.
_MAX_BIN_INDEX = 100_000


def clean_quality_labels(labels_df: DataFrame) -> DataFrame:
    """Return `doc_id` and a boolean `good` for ids with a `quality` of 0 or 1, dropping ids with conflicting labels."""
    grouped = labels_df.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy(
        "doc_id"
    )
    consistent_df = grouped.agg(
        F.min("quality").alias("worst"), F.max("quality").alias("best")
    ).filter("worst = best")
    return consistent_df.selectExpr("doc_id", "best = 1 AS good")


@dataclass(frozen=True)
class ScoreHistogram:
    """Candidate `cutoffs` in ascending order, with cumulative counts of all, good and bad rows scoring below each."""

    cutoffs: np.ndarray
    rows: np.ndarray
    good: np.ndarray
    bad: np.ndarray

    @classmethod
    def of(
        cls, scored_df: DataFrame, score: Column, labels_df: DataFrame, bin_width: float
    ) -> ScoreHistogram:
        """Build a histogram of all rows by `score` (higher is better), with cutoffs halfway between non-empty bins."""
        bin_index = greatest(
            least(floor(score / bin_width), lit(_MAX_BIN_INDEX)), lit(-_MAX_BIN_INDEX)
        )
        binned_df = scored_df.select("doc_id", bin_index.alias("bin")).join(
            clean_quality_labels(labels_df), "doc_id", "left"
        )
        counts = (
            binned_df.groupBy("bin")
            .agg(count("*"), count_if("good"), count_if(~col("good")))
            .collect()
        )
        histogram = np.array(sorted(counts) or [(0, 0, 0, 0)])
        bins = histogram[:, 0]
        cutoffs = (
            np.concatenate(
                [[bins[0] - 1], (bins[:-1] + 1 + bins[1:]) / 2, [bins[-1] + 2]]
            )
            * bin_width
        )
        return cls(
            cutoffs, *np.cumsum(np.pad(histogram[:, 1:], ((1, 0), (0, 0))), axis=0).T
        )

    def quantile(self, fraction: float) -> float:
        """Return the cutoff that comes closest to rejecting `fraction` of all rows, without splitting tied scores."""
        return float(
            self.cutoffs[np.abs(self.rows - fraction * self.rows[-1]).argmin()]
        )

    def best_share(self, rejection_cost: float) -> float:
        """Return the rejection rate that minimizes misclassification cost on the labelled rows.

        Rejecting a good row costs `rejection_cost`, and accepting a bad row costs `1 - rejection_cost`. Ties go to
        the optimal cutoff nearest the midpoint of the tied range. Returns 0 unless there are both good and bad rows.
        """
        if not (self.good[-1] and self.bad[-1]):
            return 0.0
        costs = rejection_cost * self.good + (1 - rejection_cost) * (
            self.bad[-1] - self.bad
        )
        best_indices = np.flatnonzero(costs == costs.min())
        midpoint = self.cutoffs[best_indices[[0, -1]]].mean()
        return float(
            self.rows[
                best_indices[np.abs(self.cutoffs[best_indices] - midpoint).argmin()]
            ]
            / self.rows[-1]
        )
