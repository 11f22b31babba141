import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from millrace.errors import ModelError
from millrace.plans.credit.applications import FEATURES
from millrace.plans.credit.formula import RISK_WEIGHTS
from millrace.plans.credit.job import run_credit_default
from millrace.plans.credit.queries import (
    credit_feature_importance,
    credit_forest_scores,
    credit_formula_evaluation,
    credit_out_of_bag_accuracy,
)
from tests.odd_tables import write_table
from tests.support import pairwise_auc


def test_forest_holdout_auc_is_close_to_true_formula(spark, data_dir):
    raw = (
        pq.read_table(f"{data_dir}/propostas_credito.parquet")
        .to_pandas()
        .set_index("proposta_id")[list(FEATURES)]
    )
    raw = raw[np.isfinite(raw).all(axis=1)]
    scored = (
        credit_forest_scores(spark, data_dir)
        .toPandas()
        .set_index("proposta_id")
        .join(raw)
    )
    assert sorted(scored.index) == sorted(raw.index)
    assert (scored.side == "unlabelled").equals(~scored.inadimplente.isin([0, 1]))
    assert (
        scored.probability.between(0, 1).all()
        and scored.groupby(list(FEATURES)).probability.nunique().max() == 1
    )
    assert (scored.predicted == (scored.probability > 0.5)).all()
    assert (scored.flagged == (scored.probability >= 0.2)).all()

    train = scored[scored.side == "train"]
    test = scored[scored.side == "test"]
    true_logits = test[list(RISK_WEIGHTS)] @ list(RISK_WEIGHTS.values())
    assert (
        pairwise_auc(test.inadimplente, test.probability)
        >= pairwise_auc(test.inadimplente, true_logits) - 0.08
    )
    assert train.probability.mean() == pytest.approx(
        train.inadimplente.mean(), abs=0.02
    )


def test_class_balancing_and_lower_threshold_each_improve_recall(
    spark, sample_dir, tmp_path
):
    comparison = run_credit_default(
        spark, f"{sample_dir}/propostas_credito.parquet", str(tmp_path)
    ).collect()
    balanced, base, low_threshold = sorted(comparison)
    for row in comparison:
        assert (row.tp + row.fp + row.fn + row.tn, row.tp + row.fn) == (
            row.test_rows,
            row.test_defaults,
        )
    assert min(balanced.recall, low_threshold.recall) > base.recall
    assert low_threshold.roc_auc == base.roc_auc and low_threshold.fp >= base.fp
    assert (
        min(base.roc_auc, balanced.roc_auc)
        >= credit_formula_evaluation(spark, sample_dir).first().roc_auc - 0.05
    )

    outputs = {
        folder.name: pq.read_table(folder).to_pandas() for folder in tmp_path.iterdir()
    }
    expected_counts = {
        "comparison": 3,
        "class_shares": 2,
        "out_of_bag": 1,
        "importances": 3,
    }
    expected_counts |= {"confusion_matrices": 12, "class_reports": 15}
    assert {name: len(pdf) for name, pdf in outputs.items()} == expected_counts
    assert outputs["importances"].importance.is_monotonic_decreasing
    assert outputs["class_shares"].row_count.sum() == base.train_rows + base.test_rows


def test_out_of_bag_accuracy_approximates_test_accuracy(spark, odd_dir):
    row = credit_out_of_bag_accuracy(spark, odd_dir).first()
    assert row.method == "k_fold"
    assert row.accuracy == row.correct / row.train_rows >= row.baseline_accuracy - 0.05
    assert abs(row.accuracy - row.test_accuracy) <= 2 / math.sqrt(row.test_rows)


def test_frequent_feature_vector_score_matches_its_default_rate(
    spark, sample_dir, tmp_path
):
    rng = random.Random(1)
    rows = pq.read_table(f"{sample_dir}/propostas_credito.parquet").to_pylist()
    for row in rows[::3]:
        row.update(
            zip(FEATURES, (3000.0, 600, 1)), inadimplente=int(rng.random() < 0.6)
        )
    write_table(tmp_path, "propostas_credito", rows)
    train = (
        credit_forest_scores(spark, str(tmp_path)).where("side = 'train'").toPandas()
    )
    frequent_group = train[
        train.proposta_id.isin([row["proposta_id"] for row in rows[::3]])
    ]
    for subset in (train, frequent_group):
        assert subset.probability.mean() == pytest.approx(
            subset.inadimplente.mean(), abs=0.02
        )
    assert (frequent_group.predicted == 1).all()


def test_mean_score_matches_default_rate_with_two_imbalanced_feature_vectors(
    spark, tmp_path
):
    rng = random.Random(2)

    def make_application(row_id):
        features = (3000.0, 600, 4 if row_id % 10 == 0 else 0)
        log_odds = sum(
            RISK_WEIGHTS[name] * value for name, value in zip(FEATURES, features)
        )
        return row_id, *features, int(rng.random() < 1 / (1 + math.exp(-log_odds)))

    write_table(
        tmp_path,
        "propostas_credito",
        [make_application(row_id) for row_id in range(20_000)],
    )
    train = (
        credit_forest_scores(spark, str(tmp_path)).where("side = 'train'").toPandas()
    )
    assert train.probability.nunique() == 2
    assert train.probability.mean() == pytest.approx(
        train.inadimplente.mean(), abs=0.02
    )


def test_constant_feature_has_zero_importance(spark, tmp_path):
    write_table(
        tmp_path,
        "propostas_credito",
        [(n, 2000.0, 300 + n, n % 3, int(n < 60)) for n in range(200)],
    )
    ranked = credit_feature_importance(spark, str(tmp_path)).collect()
    assert [(row.importance_rank, row.train_rows) for row in ranked] == [
        (1, 160),
        (2, 160),
        (3, 160),
    ]
    assert (ranked[0].feature, ranked[2].feature, ranked[2].importance) == (
        "score_credito",
        "renda_mensal",
        0,
    )
    assert sum(row.importance for row in ranked) == pytest.approx(1)


def test_job_fails_when_train_split_has_no_defaults(spark, tmp_path):
    source_path = write_table(
        tmp_path,
        "propostas_credito",
        [(n, 2000.0, 500, 1, int(n == 0)) for n in range(20)],
    )
    with pytest.raises(ModelError, match="train side .* no rows of class 1"):
        run_credit_default(spark, source_path, str(tmp_path / "out"))
