"""Cost-sensitive decision threshold selection for outcomes (see `metrics`) with scores in [0, 1]."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

# Candidate thresholds are step * 0.01 for steps 0 to 100. The product is computed in floating point, so
# the threshold at step 35 is slightly above a score of 0.35.
LAST_STEP = 100
DEFAULT_STEP = 50
_STEP_SIZE = "0.01D"


@dataclass(frozen=True)
class ErrorCosts:
    """Unit costs of a false positive (unnecessary maintenance) and a false negative (missed failure)."""

    false_alarm: int = 1_000
    miss: int = 50_000

    def total(self) -> Column:
        """Return the total misclassification cost from the `fp` and `fn` columns."""
        return expr(f"{self.false_alarm} * fp + {self.miss} * fn")


DEFAULT_COSTS = ErrorCosts()


def cost_curve(
    outcomes: DataFrame,
    group_cols: Sequence[str] = (),
    costs: ErrorCosts = DEFAULT_COSTS,
) -> DataFrame:
    """Compute `threshold`, `fp`, `fn` and `cost` per group and `step`, predicting positive when score >= threshold.

    A single pass bins each score by the highest step at which it is predicted positive. Cumulative sums over
    that histogram, which has 101 rows per group regardless of group size, evaluate all thresholds at once.
    """
    nearest_step = f"int(rint(score * {LAST_STEP}))"
    last_positive_step = expr(
        f"{nearest_step} - int(score < {nearest_step} * {_STEP_SIZE}) AS step"
    )
    histogram = (
        outcomes.groupBy(*group_cols, last_positive_step)
        .agg(
            expr(
                "struct(sum(positives) AS positives, sum(negatives) AS negatives) AS cases"
            )
        )
        .groupBy(*group_cols)
        .agg(expr("map_from_entries(collect_list(struct(step, cases))) AS cases"))
        .selectExpr("*", f"explode(sequence(0, {LAST_STEP})) AS step")
        .selectExpr(
            *group_cols,
            "step",
            *(
                f"coalesce(cases[step].{field}, 0) AS {field}"
                for field in ("positives", "negatives")
            ),
        )
    )
    step_window = Window.partitionBy(*group_cols).orderBy("step")
    cumulative_window = step_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = step_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.select(
        *group_cols,
        "step",
        expr(f"step * {_STEP_SIZE} AS threshold"),
        (
            F.sum("negatives").over(full_window)
            - F.sum("negatives").over(cumulative_window)
            + col("negatives")
        ).alias("fp"),
        (F.sum("positives").over(cumulative_window) - col("positives")).alias("fn"),
    ).withColumn("cost", costs.total())


def find_min_cost_threshold(
    curve: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's minimum-cost step (lowest on ties), its saving over the default, and all `costs` by step."""
    return (
        curve.groupBy(*group_cols)
        .agg(expr("sort_array(collect_list(struct(step, cost))).cost AS costs"))
        .selectExpr(
            "*", "int(array_position(costs, array_min(costs)) - 1) AS best_step"
        )
        .selectExpr(
            *group_cols,
            "best_step",
            f"best_step * {_STEP_SIZE} AS best_threshold",
            "costs[best_step] AS best_cost",
            f"costs[{DEFAULT_STEP}] AS default_cost",
            f"costs[{DEFAULT_STEP}] - costs[best_step] AS saving",
            "costs",
        )
    )
