"""Model evaluation queries over a data directory containing the prediction log `predicoes`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import metrics
from millrace.operators.scorecard import format_scorecard
from millrace.operators.thresholds import cost_curve
from millrace.plans.predictions import evaluation
from millrace.plans.predictions.evaluation import DEFAULT_RULE, MODEL_KEY
from millrace.plans.predictions.promotion import run_promotion_gate
from millrace.sources.scratch import create_scratch_folder
from millrace.sources.tables import read_table, table_path


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predicoes")


def _read_valid_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.get_valid_outcomes(_read_prediction_log(spark, data_dir))


def model_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix, including cells with a zero count."""
    return metrics.confusion_matrix(
        metrics.confusion_counts(
            _read_valid_outcomes(spark, data_dir), DEFAULT_RULE, MODEL_KEY
        ),
        MODEL_KEY,
    )


def model_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's accuracy, precision, recall, F1, F2 and F0.5 at a threshold of 0.5."""
    counts_df = metrics.confusion_counts(
        _read_valid_outcomes(spark, data_dir), DEFAULT_RULE, MODEL_KEY
    )
    return metrics.with_metrics(counts_df, list(metrics.F_SCORES))


def model_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's per-class metrics, accuracy, and macro and weighted averages for argmax predictions."""
    counts_df = metrics.confusion_counts(
        _read_valid_outcomes(spark, data_dir), metrics.ARGMAX_RULE, MODEL_KEY
    )
    return metrics.classification_report(counts_df, MODEL_KEY)


def model_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost of each model's false positives and false negatives at 101 thresholds."""
    return cost_curve(_read_valid_outcomes(spark, data_dir), MODEL_KEY)


def model_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's minimum-cost threshold and the savings over a threshold of 0.5."""
    return evaluation.find_best_thresholds(_read_prediction_log(spark, data_dir))


def model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a formatted management scorecard per model with metrics, confusion counts and error costs."""
    return format_scorecard(
        evaluation.build_scorecards(_read_prediction_log(spark, data_dir)), MODEL_KEY
    )


def model_cost_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's minimum-cost threshold across a range of false negative costs."""
    return evaluation.compute_cost_sensitivity(_read_prediction_log(spark, data_dir))


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's calibration curve: mean predicted probability and observed rate per score bin."""
    return evaluation.compute_calibration(_read_prediction_log(spark, data_dir))


def model_threshold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each logged score using argmax, thresholds of 0.5 and 0.2, and its model's minimum-cost threshold."""
    return evaluation.apply_decision_rules(_read_prediction_log(spark, data_dir))


def model_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three decision rules per model, including each rule's recall gain over argmax."""
    return evaluation.compare_variants(_read_prediction_log(spark, data_dir))


def model_monthly_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's predicted and observed failure rates by month."""
    return evaluation.compute_monthly_metrics(_read_prediction_log(spark, data_dir))


def model_threshold_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retune each model's threshold per half-year and report the cost of keeping the previous threshold."""
    return evaluation.review_thresholds(_read_prediction_log(spark, data_dir))


def model_promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the promotion gate and return the recorded decisions."""
    decisions_df = run_promotion_gate(
        spark,
        table_path(data_dir, "predicoes"),
        create_scratch_folder(spark, "gate"),
        "review",
    )
    return decisions_df.drop("run_name", "minimum_pct")
