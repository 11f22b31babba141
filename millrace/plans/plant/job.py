"""Plant jobs: split and scale samples, train and evaluate the failure model, and run batch inference."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from millrace.operators.classes import filter_labelled
from millrace.operators.metrics import (
    DEFAULT_THRESHOLD,
    F_SCORES,
    threshold_rule,
    confusion_counts,
    with_metrics,
)
from millrace.operators.roc import roc_auc
from millrace.operators.scaling import Scaler
from millrace.operators.scorecard import format_scorecard
from millrace.operators.splits import DEFAULT_SEED, Split
from millrace.operators.thresholds import (
    DEFAULT_COSTS,
    ErrorCosts,
    find_min_cost_threshold,
    cost_curve,
)
from millrace.plans.plant.model import FailureModel
from millrace.plans.plant.samples import (
    LABEL_COLUMN,
    filter_complete,
    prepare_samples,
    read_samples,
)
from millrace.sources.model_store import ModelStore
from millrace.sources.scratch import scratch_scope
from millrace.sources.tables import read_parquet, write_table


def run_plant_split(
    spark: SparkSession, samples: str, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Create a stratified 80/20 split of the labelled samples and standardize it using training set statistics.

    Writes `samples`, which is also returned, and `scaler`, which holds each sensor's training mean and scale.
    """
    prepared = prepare_samples(read_samples(spark, samples), seed)
    write_table(prepared.scaler.as_table(spark), f"{output}/scaler")
    return write_table(
        prepared.scaler.transform(filter_labelled(prepared.rows, LABEL_COLUMN)),
        f"{output}/samples",
    )


def run_plant_scaling(
    spark: SparkSession, samples: str, scaler: str, output: str
) -> DataFrame:
    """Standardize new samples with a `scaler` saved by `run_plant_split`, dropping incomplete samples."""
    fitted_scaler = Scaler.from_table(read_parquet(spark, scaler))
    return write_table(
        fitted_scaler.transform(filter_complete(read_samples(spark, samples))), output
    )


def _write_evaluation(
    split: Split, outcomes_df: DataFrame, costs: ErrorCosts, output: str
) -> DataFrame:
    curve_df = write_table(cost_curve(outcomes_df, costs=costs), f"{output}/cost_curve")
    min_cost_df = find_min_cost_threshold(curve_df).select(
        struct("best_threshold", "best_cost", "default_cost", "saving")
    )
    report_df = (
        with_metrics(
            confusion_counts(outcomes_df, threshold_rule(DEFAULT_THRESHOLD)),
            list(F_SCORES),
        )
        .withColumns(
            {
                "roc_auc": roc_auc(outcomes_df).select("roc_auc").scalar(),
                "cheapest": min_cost_df.scalar(),
            }
        )
        .selectExpr(
            f"{split.train_rows}L AS train_rows",
            f"{split.test_rows}L AS test_rows",
            f"{split.test_sizes[1]}L AS test_failures",
            "* EXCEPT (cheapest)",
            "cheapest.*",
        )
    )
    saved_report_df = write_table(report_df, f"{output}/report")
    write_table(format_scorecard(saved_report_df), f"{output}/scorecard")
    return saved_report_df


@scratch_scope()
def run_plant_failure(
    spark: SparkSession,
    samples: str,
    output: str,
    seed: int = DEFAULT_SEED,
    false_alarm_cost: int = DEFAULT_COSTS.false_alarm,
    miss_cost: int = DEFAULT_COSTS.miss,
) -> DataFrame:
    """Train the failure model, evaluate it on the test set and find the minimum-cost alarm threshold.

    Writes the single-row `report`, which is also returned, the formatted `scorecard`, the `cost_curve`,
    and the tuned model under `models`.
    """
    costs = ErrorCosts(false_alarm_cost, miss_cost)
    prepared = prepare_samples(read_samples(spark, samples), seed)
    model = FailureModel.fit(prepared, seed)
    report_df = _write_evaluation(
        prepared.split, model.test_outcomes(prepared), costs, output
    )
    replace(model, threshold=report_df.first().best_threshold).save(
        ModelStore(spark, f"{output}/models")
    )
    return report_df


def run_plant_alarms(
    spark: SparkSession, samples: str, models: str, output: str
) -> DataFrame:
    """Score every complete sample with the saved failure model and write the `alarms` table."""
    model = FailureModel.load(ModelStore(spark, models))
    return write_table(
        model.score(filter_complete(read_samples(spark, samples))), f"{output}/alarms"
    )
