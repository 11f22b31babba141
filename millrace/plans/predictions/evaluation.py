"""Per-model evaluations of the prediction log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lag, lit, struct

from millrace.functions.dates import month_start
from millrace.operators.joins import join_dimension
from millrace.operators.metrics import (
    DEFAULT_THRESHOLD,
    F_SCORES,
    ARGMAX_RULE,
    LOWERED_THRESHOLD,
    to_outcomes,
    threshold_rule,
    confusion_by_variant,
    confusion_aggs,
    with_metrics,
)
from millrace.operators.roc import roc_auc
from millrace.operators.thresholds import (
    DEFAULT_COSTS,
    DEFAULT_STEP,
    ErrorCosts,
    find_min_cost_threshold,
    cost_curve,
)
from millrace.sources.scratch import materialize

MODEL_KEY = ("modelo_id",)
DEFAULT_RULE = threshold_rule(DEFAULT_THRESHOLD)

# False negative costs evaluated in the cost sensitivity analysis.
MISS_COSTS = (1_000, 5_000, 10_000, 25_000, 50_000, 100_000, 250_000)

_HAS_VALID_SCORE = "probabilidade BETWEEN 0 AND 1"


def get_valid_outcomes(predictions_df: DataFrame) -> DataFrame:
    """Return outcomes for the predictions that have a score in [0, 1] and a known label."""
    return to_outcomes(
        predictions_df.filter(_HAS_VALID_SCORE), "rotulo", "probabilidade"
    )


def get_all_outcomes(predictions_df: DataFrame) -> DataFrame:
    """Return outcomes for all predictions. Invalid predictions count as neither positive nor negative."""
    return predictions_df.selectExpr(
        "*",
        "probabilidade AS score",
        f"if({_HAS_VALID_SCORE} AND rotulo = 1, 1L, 0L) AS positives",
        f"if({_HAS_VALID_SCORE} AND rotulo = 0, 1L, 0L) AS negatives",
    )


def find_best_thresholds(
    predictions_df: DataFrame, costs: ErrorCosts = DEFAULT_COSTS
) -> DataFrame:
    """Return each model's minimum-cost threshold and the savings over the default threshold."""
    return find_min_cost_threshold(
        cost_curve(get_valid_outcomes(predictions_df), MODEL_KEY, costs), MODEL_KEY
    ).drop("costs")


def build_scorecards(
    predictions_df: DataFrame, costs: ErrorCosts = DEFAULT_COSTS
) -> DataFrame:
    """Return one row per model with its confusion counts, all metrics, ROC AUC and minimum-cost threshold."""
    outcomes_df = get_valid_outcomes(predictions_df)
    curve_df = cost_curve(outcomes_df, MODEL_KEY, costs)
    summary_df = (
        curve_df.filter(f"step = {DEFAULT_STEP}")
        .select(*MODEL_KEY, "fp", "fn")
        .join(find_min_cost_threshold(curve_df, MODEL_KEY).drop("costs"), *MODEL_KEY)
        .join(roc_auc(outcomes_df, MODEL_KEY), *MODEL_KEY)
    )
    return with_metrics(
        summary_df.selectExpr("*", "positives - fn AS tp", "negatives - fp AS tn"),
        list(F_SCORES),
    )


def compute_cost_sensitivity(
    predictions_df: DataFrame,
    miss_costs: Sequence[int] = MISS_COSTS,
    costs: ErrorCosts = DEFAULT_COSTS,
) -> DataFrame:
    """Return each model's best threshold per false negative cost, and the `regret` of keeping the current one."""
    current_step = F.min(struct("cost", "step")).over(Window.partitionBy(*MODEL_KEY))[
        "step"
    ]
    scenarios_df = (
        cost_curve(get_valid_outcomes(predictions_df), MODEL_KEY, costs)
        .withColumn("current_step", current_step)
        .withColumn("miss_cost", explode(lit(list(miss_costs)).cast("array<bigint>")))
        .withColumn("cost", expr(f"{costs.false_alarm} * fp + miss_cost * fn"))
    )
    return (
        scenarios_df.groupBy(*MODEL_KEY, "miss_cost", "current_step")
        .agg(
            expr("min(cost) FILTER (WHERE step = current_step) AS current_cost"),
            expr("min(struct(cost, step)).step AS best_step"),
            expr("min(cost) AS best_cost"),
        )
        .selectExpr("*", "current_cost - best_cost AS regret")
    )


def compute_calibration(predictions_df: DataFrame) -> DataFrame:
    """Compare the mean score with the observed failure rate per model and equal-width score bin (`band` 0 to 9)."""
    return (
        get_valid_outcomes(predictions_df)
        .groupBy(*MODEL_KEY, expr("int(least(floor(score * 10), 9)) AS band"))
        .agg(
            expr("count(*) AS usable"),
            expr("avg(score) AS mean_probability"),
            expr("avg(positives) AS observed_rate"),
        )
        .selectExpr("*", "mean_probability - observed_rate AS overestimate")
    )


def apply_decision_rules(
    predictions_df: DataFrame, costs: ErrorCosts = DEFAULT_COSTS
) -> DataFrame:
    """Label each prediction under four decision rules. A label is null without a valid score and a threshold."""
    thresholds_df = materialize(
        find_best_thresholds(predictions_df, costs).select(*MODEL_KEY, "best_threshold")
    )
    scores_df = predictions_df.selectExpr(
        "predicao_id",
        *MODEL_KEY,
        f"if({_HAS_VALID_SCORE}, probabilidade, NULL) AS score",
    )
    return join_dimension(
        scores_df, thresholds_df, *MODEL_KEY, spread_by="predicao_id", how="left"
    ).selectExpr(
        "predicao_id",
        *MODEL_KEY,
        f"int({ARGMAX_RULE}) AS label_argmax",
        f"int({DEFAULT_RULE}) AS label_default",
        f"int({threshold_rule(LOWERED_THRESHOLD)}) AS label_low",
        "int(score >= best_threshold) AS label_best",
    )


def compare_variants(predictions_df: DataFrame) -> DataFrame:
    """Evaluate each model with argmax, a lowered threshold and a majority-class baseline (class 0 on a tie)."""
    rules = {
        "base": ARGMAX_RULE,
        "threshold": threshold_rule(LOWERED_THRESHOLD),
        "always": "true",
        "never": "false",
    }
    majority_variant_expr = "if(tp + fn > fp + tn, 'always', 'never')"
    counts_df = (
        confusion_by_variant(get_valid_outcomes(predictions_df), rules, MODEL_KEY)
        .withColumn(
            "variant",
            expr(f"if(variant = {majority_variant_expr}, 'majority', variant)"),
        )
        .filter("variant NOT IN ('always', 'never')")
    )
    base_recall = F.max(expr("if(variant = 'base', recall, NULL)")).over(
        Window.partitionBy(*MODEL_KEY)
    )
    return with_metrics(counts_df).withColumn(
        "recall_gain", col("recall") - base_recall
    )


def compute_monthly_metrics(predictions_df: DataFrame) -> DataFrame:
    """Return each model's monthly predicted and observed rates, with the month-over-month change in recall."""
    monthly_df = (
        get_valid_outcomes(predictions_df)
        .groupBy(*MODEL_KEY, month_start("pontuado_em").alias("data_mes"))
        .agg(
            *confusion_aggs(DEFAULT_RULE),
            expr("count(*) AS usable"),
            expr("avg(score) AS mean_probability"),
        )
    )
    previous_row = lag(struct("data_mes", "recall")).over(
        Window.partitionBy(*MODEL_KEY).orderBy("data_mes")
    )
    return (
        with_metrics(monthly_df)
        .withColumn("previous", previous_row)
        .selectExpr(
            *MODEL_KEY,
            "data_mes",
            "usable",
            "(tp + fn) / usable AS observed_rate",
            "(tp + fp) / usable AS alarm_rate",
            "mean_probability",
            "accuracy",
            "recall",
            "if(add_months(previous.data_mes, 1) = data_mes, recall - previous.recall, NULL) AS recall_change",
        )
    )


def review_thresholds(
    predictions_df: DataFrame, costs: ErrorCosts = DEFAULT_COSTS
) -> DataFrame:
    """Return each model's minimum-cost threshold per half-year, and the cost of keeping the previous threshold."""
    half_year_start_expr = "make_date(year(date(pontuado_em)), if(month(date(pontuado_em)) <= 6, 1, 7), 1) AS half_start"
    group_keys = [*MODEL_KEY, "half_start"]
    thresholds_df = find_min_cost_threshold(
        cost_curve(
            get_valid_outcomes(predictions_df).selectExpr("*", half_year_start_expr),
            group_keys,
            costs,
        ),
        group_keys,
    )
    previous_step = lag("best_step", 1, DEFAULT_STEP).over(
        Window.partitionBy(*MODEL_KEY).orderBy("half_start")
    )
    return thresholds_df.withColumn("carried_step", previous_step).selectExpr(
        *group_keys,
        "best_step",
        "best_cost",
        "default_cost",
        "carried_step",
        "costs[carried_step] AS carried_cost",
    )
