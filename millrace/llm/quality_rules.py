"""Quality filtering with two fixed rules and an isolation forest that detects outliers in document statistics."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from millrace.functions.draws import uniform
from millrace.llm.batches import WordBatch, with_text_columns
from millrace.llm.cutoffs import ScoreHistogram
from millrace.llm.isolation_forest import IsolationForest
from millrace.llm.rule_statistics import (
    COUNT_COLUMNS,
    LEXICAL_RATIOS,
    compute_rule_counts,
    compute_rule_ratios,
)
from millrace.llm.samples import sample_rows
from millrace.sources.scratch import materialize

_ANOMALY_BIN_WIDTH = 1e-4


def with_rule_counts(docs: DataFrame) -> DataFrame:
    """Add the `rule_statistics` count columns, computed on the full text."""
    return with_text_columns(
        docs,
        lambda texts: compute_rule_counts(texts, WordBatch.of(texts)),
        dict.fromkeys(COUNT_COLUMNS, "long"),
    )


def _compute_anomaly_score(
    counts: DataFrame, num_trees: int, rows_per_tree: int, seed: int
) -> Column:
    """Fit an isolation forest on a uniform sample of `counts` and return an anomaly score column for that DataFrame."""
    sample = sample_rows(
        counts, num_trees * rows_per_tree, uniform(seed, "isolation", *counts.columns)
    )
    columns = {name: [row[name] for row in sample] for name in COUNT_COLUMNS}
    forest = IsolationForest(
        compute_rule_ratios(columns, LEXICAL_RATIOS), num_trees, rows_per_tree, seed
    )

    @arrow_udf("double")
    def score_anomalies(*values: pa.Array) -> pa.Array:
        return pa.array(
            forest.anomaly(
                compute_rule_ratios(dict(zip(COUNT_COLUMNS, values)), LEXICAL_RATIOS)
            )
        )

    return score_anomalies(*COUNT_COLUMNS)


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    num_trees: int = 200,
    rows_per_tree: int = 256,
    rejection_cost: float = 0.7,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, the rule counts, `base_failed`, the `anomaly` score, `threshold` and a `kept` flag for each row.

    The fixed rules reject text that is too short or too repetitive. The isolation forest scores lexical features: word
    length, symbols, letters, capitals, short words and consecutive duplicate words. As in the standard algorithm, each
    tree is fitted on `rows_per_tree` documents; the counts, scores and threshold use all documents. The threshold
    minimizes misclassification cost on documents that pass the fixed rules and have a `quality` of 0 or 1 in `labels`.
    Rejecting a good document costs `rejection_cost`, and keeping a bad one costs `1 - rejection_cost`. If either
    class is missing, only the fixed rules apply.

    Null or empty text has all-zero counts and fails, and long text is not truncated. Rows with null ids are scored but
    unlabelled. Null and conflicting labels are ignored. Tied scores and duplicate rows get the same result. Other
    columns are dropped, and empty input returns no rows.
    """
    counts = materialize(with_rule_counts(docs.select("doc_id", "text")).drop("text"))
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    base_failed = (col("n_words") < min_words) | too_repetitive
    anomaly_score = _compute_anomaly_score(counts, num_trees, rows_per_tree, seed)
    scored = materialize(
        counts.withColumns({"base_failed": base_failed, "anomaly": anomaly_score})
    )
    histogram = ScoreHistogram.of(
        scored.filter("NOT base_failed"), -col("anomaly"), labels, _ANOMALY_BIN_WIDTH
    )
    threshold = -histogram.quantile(histogram.best_share(rejection_cost))
    passes_rules = ~col("base_failed") & (col("anomaly") <= threshold)
    return scored.withColumns({"threshold": lit(threshold), "kept": passes_rules})
