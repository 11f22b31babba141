"""Confusion counts and derived metrics for binary classifiers.

The input is a table of *outcomes*: rows with a `score` and the number of `positives` and `negatives`
with that score. A row may represent one sample or, if pre-aggregated, many. A *rule* is a SQL predicate
on `score` that is true when class 1 is predicted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

DEFAULT_THRESHOLD = 0.5
LOWERED_THRESHOLD = 0.20

# At a score of exactly 0.5, argmax predicts class 0 while the default threshold predicts class 1.
ARGMAX_RULE = "score > 0.5D"

# Maps each F-score name to its beta, the weight given to recall.
F_SCORES = {"f1": 1.0, "f2": 2.0, "f05": 0.5}


def threshold_rule(threshold: float) -> str:
    """Return the rule that predicts class 1 for scores at or above `threshold`."""
    return f"score >= {float(threshold)!r}D"


def to_outcomes(df: DataFrame, label: str, score: str = "probability") -> DataFrame:
    """Convert the rows labelled 0 or 1 to single-sample outcomes, dropping all others."""
    return df.filter(f"`{label}` IN (0, 1)").selectExpr(
        "*",
        f"`{score}` AS score",
        f"bigint(`{label}`) AS positives",
        f"bigint(1 - `{label}`) AS negatives",
    )


def _confusion_aggs_sql(rule: str) -> list[str]:
    return [
        f"coalesce(sum(if({rule}, positives, 0)), 0) AS tp",
        f"coalesce(sum(if({rule}, negatives, 0)), 0) AS fp",
        f"coalesce(sum(if({rule}, 0, positives)), 0) AS fn",
        f"coalesce(sum(if({rule}, 0, negatives)), 0) AS tn",
    ]


def confusion_aggs(rule: str) -> list[Column]:
    """Return the `tp`, `fp`, `fn` and `tn` aggregate expressions for a rule."""
    return [expr(agg_sql) for agg_sql in _confusion_aggs_sql(rule)]


def confusion_counts(
    outcomes: DataFrame, rule: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row of confusion counts per group."""
    return outcomes.groupBy(*group_cols).agg(*confusion_aggs(rule))


def confusion_by_variant(
    outcomes: DataFrame, rules: Mapping[str, str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts per group and rule in a single pass. `variant` holds the rule name."""
    variants = (
        f"struct('{name}' AS variant, {', '.join(_confusion_aggs_sql(rule))})"
        for name, rule in rules.items()
    )
    counts = outcomes.groupBy(*group_cols).agg(
        expr(f"array({', '.join(variants)}) AS variants")
    )
    return counts.selectExpr(*group_cols, "inline(variants)")


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _f_score_sql(beta: float, tp: str = "tp", fp: str = "fp", fn: str = "fn") -> str:
    weighted_tp = f"{1 + beta**2}D * {tp}"
    return _safe_divide_sql(weighted_tp, f"{weighted_tp} + {beta**2}D * {fn} + {fp}")


def with_metrics(counts: DataFrame, f_scores: Sequence[str] = ("f1",)) -> DataFrame:
    """Add accuracy, precision, recall and the named F-scores to confusion counts. Division by zero gives 0."""
    return counts.selectExpr(
        "*",
        f"{_safe_divide_sql('tp + tn', 'tp + fp + fn + tn')} AS accuracy",
        f"{_safe_divide_sql('tp', 'tp + fp')} AS precision",
        f"{_safe_divide_sql('tp', 'tp + fn')} AS recall",
        *(f"{_f_score_sql(F_SCORES[name])} AS {name}" for name in f_scores),
    )


def confusion_matrix(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts into four rows per group, one for each `actual` and `predicted` pair."""
    return counts.selectExpr(
        *group_cols,
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, row_count)",
    )


def classification_report(
    counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return five rows per group: per-class precision, recall, F1 and support; accuracy; macro and weighted averages."""

    def class_metrics_sql(tp: str, fp: str, fn: str) -> dict[str, str]:
        return {
            "precision": _safe_divide_sql(tp, f"{tp} + {fp}"),
            "recall": _safe_divide_sql(tp, f"{tp} + {fn}"),
            "f1": _f_score_sql(1.0, tp, fp, fn),
        }

    negative = class_metrics_sql("tn", "fn", "fp")
    positive = class_metrics_sql("tp", "fp", "fn")
    total = "tp + fp + fn + tn"
    weighted_sums = [
        f"{negative[name]} * (tn + fp) + {positive[name]} * (tp + fn)"
        for name in positive
    ]
    report_rows = {
        "0": [*negative.values(), "tn + fp"],
        "1": [*positive.values(), "tp + fn"],
        "accuracy": ["NULL", "NULL", _safe_divide_sql("tp + tn", total), total],
        "macro avg": [
            *(f"({negative[name]} + {positive[name]}) / 2" for name in positive),
            total,
        ],
        "weighted avg": [
            *(_safe_divide_sql(weighted_sum, total) for weighted_sum in weighted_sums),
            total,
        ],
    }
    stack_args = ", ".join(
        f"'{row_name}', {', '.join(metrics)}"
        for row_name, metrics in report_rows.items()
    )
    return counts.selectExpr(
        *group_cols,
        f"stack({len(report_rows)}, {stack_args}) AS (line, precision, recall, f1, support)",
    )
