"""The fixed logistic risk formula, used as the baseline for trained models."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from millrace.operators.logistic import fit_logistic, with_logistic_score
from millrace.operators.metrics import (
    DEFAULT_THRESHOLD,
    LOWERED_THRESHOLD,
    to_outcomes,
    threshold_rule,
    confusion_by_variant,
    with_metrics,
)
from millrace.operators.roc import roc_auc
from millrace.plans.credit.applications import LABEL_COLUMN, usable
from millrace.sources.scratch import materialize
from millrace.sources.tables import create_small_dataframe

# Change in the log-odds of default per unit of income, per credit score point and per active loan.
RISK_WEIGHTS = {
    "renda_mensal": -0.0003,
    "score_credito": -0.005,
    "emprestimos_ativos": 0.8,
}


def evaluate_formula(
    applications: DataFrame, weights: Mapping[str, float] = RISK_WEIGHTS
) -> DataFrame:
    """Evaluate the formula against observed defaults, returning one row of metrics per threshold (0.5 and 0.2).

    Applications are compared by log-odds, which do not saturate. These are rounded to nine decimal places
    so that scores differing only by floating-point error count as ties.
    """
    scored = with_logistic_score(usable(applications), weights).selectExpr(
        LABEL_COLUMN, "round(z, 9) AS z"
    )
    outcomes = to_outcomes(materialize(scored), LABEL_COLUMN, "z")
    thresholds = (DEFAULT_THRESHOLD, LOWERED_THRESHOLD)
    rules = {
        str(threshold): threshold_rule(math.log(threshold / (1 - threshold)))
        for threshold in thresholds
    }
    counts = confusion_by_variant(outcomes, rules).selectExpr(
        "double(variant) AS threshold", "tp", "fp", "fn", "tn"
    )
    return with_metrics(counts).withColumn(
        "roc_auc", roc_auc(outcomes).select("roc_auc").scalar()
    )


def refit_formula(
    applications: DataFrame, weights: Mapping[str, float] = RISK_WEIGHTS
) -> DataFrame:
    """Refit the formula on observed defaults and return the original and fitted weight for each feature."""
    fit = fit_logistic(usable(applications), LABEL_COLUMN, start=weights)
    return create_small_dataframe(
        applications.sparkSession,
        [
            (name, fit.row_count, weights[name], fit.weights[name], fit.log_loss)
            for name in weights
        ],
        {
            "feature": "string",
            "usable_rows": "bigint",
            "formula_weight": "double",
            "fitted_weight": "double",
            "log_loss": "double",
        },
    )
