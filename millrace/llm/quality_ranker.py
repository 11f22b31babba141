"""Quality classifier trained on pairwise preferences with the Bradley-Terry model.

Each text has a *strength* that is linear in its features. The probability that one text is preferred to another is
the logistic function of their strength difference. The features are the rule statistics and a hashed bag of words.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, exp, lit, udf, when

from millrace.functions.draws import uniform
from millrace.llm.batches import (
    Columns,
    WordBatch,
    sanitize_utf8,
    to_list_array,
    mark_run_starts,
    use_small_batches,
    with_text_columns,
)
from millrace.llm.columns import prefix_columns, document_key, restore_columns
from millrace.llm.cutoffs import ScoreHistogram, clean_quality_labels
from millrace.llm.rule_statistics import (
    REPETITION_RATIOS,
    LEXICAL_RATIOS,
    compute_rule_counts,
    compute_rule_ratios,
)
from millrace.llm.samples import sample_rows
from millrace.sources.scratch import materialize
from millrace.sources.tables import create_small_dataframe

_SHARES = LEXICAL_RATIOS + REPETITION_RATIOS
# Piecewise linear encoding: one ramp between adjacent knots, so both high and low values of a ratio can be penalized.
_RAMP_KNOTS = np.array([0, 0.05, 0.1, 0.2, 0.4, 0.7, 1])
_RAMP_HEIGHT = 2.0
_NUM_RAMPS = len(_SHARES) * (len(_RAMP_KNOTS) - 1)
_WORD_HASH_BITS = 14
_NUM_FEATURES = _NUM_RAMPS + 2**_WORD_HASH_BITS
_PAIRS_PER_TASK = 2_500
_STRENGTH_BIN_WIDTH = 1e-3


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's sparse feature matrix in COO format (row, feature, value). Word features are L2-normalized."""
    words = WordBatch.of(texts)
    ratios = compute_rule_ratios(compute_rule_counts(texts, words), _SHARES)
    ramps = _RAMP_HEIGHT * np.clip(
        (ratios[..., None] - _RAMP_KNOTS[:-1]) / np.diff(_RAMP_KNOTS), 0, 1
    )
    ramp_rows, ramp_features = np.indices((len(texts), _NUM_RAMPS)).reshape(2, -1)
    flat_indices = np.sort(
        words.owners << _WORD_HASH_BITS
        | (words.hashes() >> np.uint64(64 - _WORD_HASH_BITS)).astype(np.int64)
    )
    run_starts = np.flatnonzero(mark_run_starts(flat_indices))
    word_rows, buckets = np.divmod(flat_indices[run_starts], 2**_WORD_HASH_BITS)
    frequencies = (
        np.diff(run_starts, append=len(flat_indices)) / words.counts[word_rows]
    )
    return (
        np.concatenate([ramp_rows, word_rows]),
        np.concatenate([ramp_features, buckets + _NUM_RAMPS]),
        np.concatenate([ramps.ravel(), np.sqrt(frequencies)]),
    )


def _feature_differences(preferred: pa.Array, other: pa.Array) -> pa.Array:
    """Return each pair's feature difference (`preferred` minus `other`) as a sparse vector with ascending indices."""
    num_pairs = len(preferred)
    rows, features, values = _features(pa.concat_arrays([preferred, other]))
    flat_indices, inverse = np.unique(
        rows % num_pairs * _NUM_FEATURES + features, return_inverse=True
    )
    differences = np.bincount(inverse, np.where(rows < num_pairs, values, -values))
    sizes = np.bincount(flat_indices // _NUM_FEATURES, minlength=num_pairs)
    columns = {
        "features": to_list_array(flat_indices % _NUM_FEATURES, sizes),
        "values": to_list_array(differences, sizes),
    }
    return pa.record_batch(columns).to_struct_array()


def with_strength(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add `strength`, computed on the full text with the `weights` from `fit_ranker`. Null text is treated as empty."""

    def compute_strengths(texts: pa.Array) -> Columns:
        rows, features, values = _features(texts)
        return {"strength": np.bincount(rows, weights[features] * values, len(texts))}

    return with_text_columns(docs, compute_strengths, {"strength": "double"})


def fit_ranker(pairs: DataFrame, reg_param: float = 1e-4) -> np.ndarray:
    """Fit weights that minimize logistic loss on the feature differences between the `preferred` and `other` texts.

    This is logistic regression with no intercept and every label set to 1. Returns zero weights if there are no pairs.
    """
    use_small_batches(pairs.sparkSession)
    diff_udf = arrow_udf(
        _feature_differences, "features array<long>, values array<double>"
    )
    differences = materialize(
        pairs.select(
            diff_udf(sanitize_utf8("preferred"), sanitize_utf8("other")).alias("pair")
        )
    )
    if not (num_pairs := differences.count()):
        return np.zeros(_NUM_FEATURES)
    to_vector = udf(
        lambda features, values: SparseVector(_NUM_FEATURES, features, values),
        VectorUDT(),
    )
    repartitioned = differences.repartition(math.ceil(num_pairs / _PAIRS_PER_TASK))
    examples = repartitioned.select(
        to_vector("pair.features", "pair.values").alias("features"),
        lit(1.0).alias("label"),
    )
    regression = LogisticRegression(
        fitIntercept=False, regParam=reg_param, standardization=False, maxIter=60
    )
    return regression.fit(examples).coefficients.toArray()


def build_preference_pairs(
    docs: DataFrame, labels: DataFrame, max_pairs: int = 10_000, seed: int = 0
) -> DataFrame:
    """Pair texts of positively labelled documents (`preferred`) with those of negatively labelled ones (`other`).

    Samples at most `max_pairs` documents per class. The minority class is cycled to match the majority class.
    """
    labelled = materialize(
        clean_quality_labels(labels).join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample_key = uniform(seed, "preference", "doc_id")
    samples = (
        sample_rows(labelled.filter(condition), max_pairs, sample_key)
        for condition in ("good", "NOT good")
    )
    positive_ids, negative_ids = ([row.doc_id for row in sample] for sample in samples)
    num_pairs = (
        max(len(positive_ids), len(negative_ids))
        if positive_ids and negative_ids
        else 0
    )
    members = [
        (i, ids is positive_ids, ids[i % len(ids)])
        for i in range(num_pairs)
        for ids in (positive_ids, negative_ids)
    ]
    members = create_small_dataframe(
        docs.sparkSession, members, {"pair": "int", "good": "boolean", "doc_id": "long"}
    )
    texts = docs.select("doc_id", "text").join(broadcast(members), "doc_id")
    return texts.groupBy("pair").agg(
        F.min(when(col("good"), col("text"))).alias("preferred"),
        F.min(when(~col("good"), col("text"))).alias("other"),
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    accept_threshold: float = 0.3,
    max_pairs: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, the document `key`, `strength`, a `score` from 0 to 1 and an `accepted` flag for each row.

    The ranker is trained on at most `max_pairs` pairs of documents with `quality` 1 and 0 in `labels`; scores
    depend only on the text. The cutoff is the `reject_share` quantile of all document strengths. By default, that
    fraction minimizes misclassification cost on all labelled rows, assuming a document should be kept when its
    probability of being good is at least `accept_threshold`. Scores are scaled so the cutoff maps to that threshold.

    Null text is scored as empty, and long text is not truncated. Rows with null ids are scored but unlabelled. Null
    and conflicting labels are ignored, and all documents are accepted if either class is missing. Tied strengths and
    duplicate rows get the same prediction. Other columns are dropped, and empty input returns no rows.
    """
    weights = fit_ranker(build_preference_pairs(docs, labels, max_pairs, seed))
    keyed = docs.select("doc_id", document_key().alias("key"), "text")
    strengths = materialize(with_strength(keyed, weights).drop("text"))
    histogram = ScoreHistogram.of(
        strengths, col("strength"), labels, _STRENGTH_BIN_WIDTH
    )
    cutoff = histogram.quantile(
        histogram.best_share(1 - accept_threshold)
        if reject_share is None
        else reject_share
    )
    score = accept_threshold / (
        accept_threshold + (1 - accept_threshold) * exp(cutoff - col("strength"))
    )
    return strengths.withColumns(
        {"score": score, "accepted": score >= accept_threshold}
    )


def drop_rejected(docs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Remove the rows of `docs` that `classify_quality` rejected, preserving all columns."""
    return restore_columns(
        prefix_columns(docs, key=document_key()).join(
            predictions.filter("NOT accepted"), "key", "left_anti"
        )
    )
