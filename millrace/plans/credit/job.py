"""Credit default job: compare a base random forest with two strategies for handling class imbalance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.operators.classes import class_balance
from millrace.operators.metrics import (
    ARGMAX_RULE,
    LOWERED_THRESHOLD,
    threshold_rule,
    classification_report,
    confusion_counts,
    confusion_matrix,
    with_metrics,
)
from millrace.operators.roc import roc_auc
from millrace.operators.rows import union_all
from millrace.operators.splits import DEFAULT_SEED, Split
from millrace.plans.credit.applications import LABEL_COLUMN, read_applications, usable
from millrace.plans.credit.forests import (
    TrainingSet,
    estimate_accuracy,
    rank_feature_importances,
)
from millrace.session import run_together
from millrace.sources.scratch import scratch_scope
from millrace.sources.tables import write_table, write_tables

_VARIANT_KEY = ["variant"]


def _compare_variants(
    split: Split,
    base_outcomes: DataFrame,
    balanced_outcomes: DataFrame,
    threshold: float,
) -> DataFrame:
    """Compute metrics for each variant from the test outcomes of the two forests."""
    variants = {
        "base": base_outcomes,
        "balanced": balanced_outcomes,
        "threshold": base_outcomes,
    }
    outcomes = union_all(
        df.withColumn("variant", lit(name)) for name, df in variants.items()
    )
    rule = f"if(variant = 'threshold', {threshold_rule(threshold)}, {ARGMAX_RULE})"
    counts = confusion_counts(outcomes, rule, _VARIANT_KEY).selectExpr(
        "variant",
        f"{split.train_rows}L AS train_rows",
        f"{split.test_rows}L AS test_rows",
        f"{split.test_sizes[1]}L AS test_defaults",
        "* EXCEPT (variant)",
    )
    return with_metrics(counts).join(
        roc_auc(outcomes, _VARIANT_KEY).select("variant", "roc_auc"), "variant"
    )


@scratch_scope()
def run_credit_default(
    spark: SparkSession,
    applications: str,
    output: str,
    seed: int = DEFAULT_SEED,
    threshold: float = LOWERED_THRESHOLD,
) -> DataFrame:
    """Compare a base forest with class-weighted and lower-threshold variants on the same test set.

    When defaults are rare, high accuracy can mask low recall; both variants trade precision
    for recall. Writes `comparison`, which is also returned, `class_shares`, `out_of_bag`, `importances`,
    `confusion_matrices` and `class_reports`.
    """
    applications_df = read_applications(spark, applications)
    dataset = TrainingSet.prepare(applications_df, seed)
    base_forest, balanced_forest, out_of_fold_correct = run_together(
        spark,
        dataset.fit,
        lambda: dataset.fit(balanced=True),
        dataset.right_out_of_fold,
    )
    base_outcomes, balanced_outcomes = run_together(
        spark,
        lambda: dataset.test_outcomes(base_forest),
        lambda: dataset.test_outcomes(balanced_forest),
    )
    comparison = write_table(
        _compare_variants(dataset.split, base_outcomes, balanced_outcomes, threshold),
        f"{output}/comparison",
    )
    write_tables(
        output,
        {
            "class_shares": class_balance(usable(applications_df), LABEL_COLUMN),
            "out_of_bag": estimate_accuracy(
                dataset.split, out_of_fold_correct, base_outcomes
            ),
            "importances": rank_feature_importances(dataset, base_forest),
            "confusion_matrices": confusion_matrix(comparison, _VARIANT_KEY),
            "class_reports": classification_report(comparison, _VARIANT_KEY),
        },
    )
    return comparison
