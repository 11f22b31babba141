"""Model promotion gate: approve or reject each model in the prediction log and record the decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from millrace.operators.gate import MINIMUM_ACCURACY, with_verdict
from millrace.operators.metrics import confusion_aggs
from millrace.plans.predictions.evaluation import (
    DEFAULT_RULE,
    MODEL_KEY,
    get_all_outcomes,
)
from millrace.sources.run_log import RunLog
from millrace.sources.schemas import TABLE_SCHEMAS
from millrace.sources.tables import read_parquet


def evaluate_for_promotion(
    log: DataFrame, minimum: float = MINIMUM_ACCURACY
) -> DataFrame:
    """Return each model's accuracy and promotion decision. `baseline_pct` is the majority-class baseline accuracy."""
    counts_df = (
        get_all_outcomes(log)
        .groupBy(*MODEL_KEY)
        .agg(expr("count(*) AS logged"), *confusion_aggs(DEFAULT_RULE))
        .selectExpr("*", "tp + fp + fn + tn AS usable", "tp + tn AS correct")
    )
    baseline_expr = (
        "try_divide(100D * greatest(tp + fn, fp + tn), usable) AS baseline_pct"
    )
    return with_verdict(counts_df, "usable", minimum).selectExpr(
        *MODEL_KEY,
        "logged",
        "usable",
        "correct",
        "accuracy_pct",
        baseline_expr,
        "verdict",
    )


def run_promotion_gate(
    spark: SparkSession,
    predictions: str,
    log: str,
    run_name: str,
    minimum: float = MINIMUM_ACCURACY,
) -> DataFrame:
    """Check each model against the minimum accuracy and append the decisions to the run log.

    Idempotent per run name: a rerun appends nothing and returns the previously recorded decisions.
    """
    decisions_df = evaluate_for_promotion(
        read_parquet(spark, predictions, TABLE_SCHEMAS["predicoes"]), minimum
    )
    return RunLog(spark, log).record(
        run_name, decisions_df.withColumn("minimum_pct", lit(float(minimum)))
    )
