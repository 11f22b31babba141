"""Format classifier evaluation metrics as a management scorecard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

_METRIC_FORMAT = "format_number({}, 4)"
_THRESHOLD_FORMAT = "format_number({}, 2)"
_COUNT_FORMAT = "string({})"
_BRL_FORMAT = "concat('R$ ', format_number({}, 2))"

# Scorecard lines in display order, as (source column, display label, format template).
SCORECARD_LINES = (
    ("accuracy", "Acurácia", _METRIC_FORMAT),
    ("precision", "Precisão", _METRIC_FORMAT),
    ("recall", "Recall", _METRIC_FORMAT),
    ("f1", "F1-Score", _METRIC_FORMAT),
    ("f2", "F2-Score", _METRIC_FORMAT),
    ("f05", "F0.5-Score", _METRIC_FORMAT),
    ("roc_auc", "AUC-ROC", _METRIC_FORMAT),
    ("tp", "TP", _COUNT_FORMAT),
    ("tn", "TN", _COUNT_FORMAT),
    ("fp", "FP", _COUNT_FORMAT),
    ("fn", "FN", _COUNT_FORMAT),
    ("default_cost", "Custo com Threshold Padrão", _BRL_FORMAT),
    ("best_threshold", "Threshold Ideal", _THRESHOLD_FORMAT),
    ("best_cost", "Custo com Threshold Ideal", _BRL_FORMAT),
    ("saving", "Economia Gerada", _BRL_FORMAT),
)


def format_scorecard(metrics: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot the `SCORECARD_LINES` columns into numbered rows with a `label` and a formatted `figure`."""
    stack_args = (
        f"{line_number}, '{label}', {template.format(column)}"
        for line_number, (column, label, template) in enumerate(SCORECARD_LINES, 1)
    )
    return metrics.selectExpr(
        *group_cols,
        f"stack({len(SCORECARD_LINES)}, {', '.join(stack_args)}) AS (line, label, figure)",
    )
