"""Credit queries over a data directory containing `propostas_credito`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.classes import class_balance
from millrace.operators.logistic import with_logistic_score
from millrace.operators.metrics import LOWERED_THRESHOLD
from millrace.plans.credit.applications import (
    ID_COLUMN,
    LABEL_COLUMN,
    read_applications,
    run_credit_split,
)
from millrace.plans.credit.forests import (
    TrainingSet,
    estimate_accuracy,
    rank_feature_importances,
    score,
)
from millrace.plans.credit.formula import RISK_WEIGHTS, evaluate_formula, refit_formula
from millrace.plans.credit.job import run_credit_default
from millrace.session import run_together
from millrace.sources.scratch import create_scratch_folder
from millrace.sources.tables import table_path


def _path(data_dir: str) -> str:
    return table_path(data_dir, "propostas_credito")


def _load_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_applications(spark, _path(data_dir))


def credit_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution and the majority-class baseline accuracy."""
    return class_balance(_load_applications(spark, data_dir), LABEL_COLUMN)


def credit_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an exact, reproducible 80/20 stratified split and return each application's train/test assignment."""
    return run_credit_split(
        spark, _path(data_dir), create_scratch_folder(spark, "credit")
    )


def credit_logistic_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's log-odds and probability of default using the fixed formula."""
    return with_logistic_score(
        _load_applications(spark, data_dir), RISK_WEIGHTS
    ).select(ID_COLUMN, "z", "probability")


def credit_formula_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the fixed formula against observed defaults at two thresholds."""
    return evaluate_formula(_load_applications(spark, data_dir))


def credit_logistic_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the formula's three weights on observed defaults."""
    return refit_formula(_load_applications(spark, data_dir))


def credit_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's probability of default for every complete application, labelled or not."""
    dataset = TrainingSet.prepare(_load_applications(spark, data_dir))
    return score(dataset.fit(), dataset.rows).selectExpr(
        ID_COLUMN,
        LABEL_COLUMN,
        "side",
        "probability",
        "int(probability > 0.5D) AS predicted",
        f"int(probability >= {LOWERED_THRESHOLD}D) AS flagged",
    )


def credit_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank income, credit score and active loans by feature importance in the forest."""
    dataset = TrainingSet.prepare(_load_applications(spark, data_dir))
    return rank_feature_importances(dataset, dataset.fit())


def credit_out_of_bag_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest's cross-validation accuracy with the majority-class baseline and test accuracy."""
    dataset = TrainingSet.prepare(_load_applications(spark, data_dir))
    forest, out_of_fold_correct = run_together(
        spark, dataset.fit, dataset.right_out_of_fold
    )
    return estimate_accuracy(
        dataset.split, out_of_fold_correct, dataset.test_outcomes(forest)
    )


def credit_default_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full credit default job and return its comparison table for the three variants."""
    return run_credit_default(
        spark, _path(data_dir), create_scratch_folder(spark, "credit")
    )
