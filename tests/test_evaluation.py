"""Tests for model evaluation, threshold selection and logistic regression."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from millrace.operators.logistic import fit_logistic
from millrace.operators.metrics import to_outcomes
from millrace.operators.thresholds import (
    ErrorCosts,
    find_min_cost_threshold,
    cost_curve,
)
from millrace.plans.credit.applications import FEATURES
from millrace.plans.credit.queries import credit_logistic_refit
from tests.support import make_df, collect_sorted


def assert_maximum_likelihood(features, labels, weights, log_loss):
    """Assert that perturbing any weight increases the log loss, which suffices because the loss is convex."""

    def compute_loss(candidate):
        return np.logaddexp(0, features @ candidate * (1 - 2 * labels)).mean()

    assert log_loss == pytest.approx(compute_loss(weights), rel=1e-10)
    for delta in np.diag(weights * 1e-5):
        assert min(
            compute_loss(weights + delta), compute_loss(weights - delta)
        ) > compute_loss(weights)


def test_thresholds_use_float_multiplication_and_ties_select_lowest(spark):
    outcomes = to_outcomes(
        make_df(spark, [(0, 0.35), (1, 0.57)], label="int", probability="double"),
        "label",
    )
    curve = cost_curve(outcomes, costs=ErrorCosts(false_alarm=2, miss=30))
    assert [cost for _, cost in collect_sorted(curve, "step", "cost")] == [2] * 35 + [
        0
    ] * 22 + [30] * 44
    assert find_min_cost_threshold(curve).first().best_step == 35


def test_logistic_refit_maximizes_likelihood(spark, data_dir):
    pdf = pq.read_table(f"{data_dir}/propostas_credito.parquet").to_pandas()
    pdf = pdf[
        pdf.inadimplente.isin([0, 1]) & np.isfinite(pdf[list(FEATURES)]).all(axis=1)
    ]
    fit = credit_logistic_refit(spark, data_dir).toPandas()
    assert set(fit.usable_rows) == {len(pdf)}
    features = pdf[fit.feature].to_numpy()
    labels = pdf.inadimplente.to_numpy()
    assert_maximum_likelihood(
        features, labels, fit.fitted_weight.to_numpy(), fit.log_loss[0]
    )


def test_logistic_fit_converges_with_misclassified_outlier(spark):
    rng = np.random.default_rng(0)
    features = np.vstack([rng.normal(size=(300, 2)) * [1000, 1], [2e7, 0]])
    labels = np.append(
        rng.random(300) < 1 / (1 + np.exp(features[:300] @ [0.001, -1])), True
    ).astype(int)
    df = make_df(
        spark,
        list(zip(*features.T, labels)),
        income="double",
        loans="double",
        label="int",
    )
    fit = fit_logistic(df, "label", start={"income": -0.001, "loans": 1.0})
    assert_maximum_likelihood(
        features, labels, np.array(list(fit.weights.values())), fit.log_loss
    )


@pytest.mark.parametrize(
    "rows", [[], [(1.0, 2.0, 1), (-1.0, -2.0, 0)], [(0.0, 0.0, 1)]], ids=len
)
def test_logistic_fit_terminates_on_degenerate_input(spark, rows):
    fit = fit_logistic(
        make_df(spark, rows, a="double", b="double", label="int"),
        "label",
        start={"a": 5.0, "b": 5.0},
    )
    assert fit.row_count == len(rows) and np.isfinite(list(fit.weights.values())).all()
