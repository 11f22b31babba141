"""Random forests for credit default: training, scoring, feature importances and cross-validation."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from millrace.functions.draws import draw
from millrace.operators.classes import balanced_weight, require_both_classes
from millrace.operators.forest import Forest, ForestShape, column_features, fit_forest
from millrace.operators.metrics import ARGMAX_RULE, to_outcomes
from millrace.operators.splits import (
    DEFAULT_SEED,
    TEST,
    TRAIN,
    Split,
    on_side,
    stratified_split,
)
from millrace.plans.credit.applications import (
    FEATURES,
    ID_COLUMN,
    LABEL_COLUMN,
    filter_complete,
    usable,
)
from millrace.session import run_together
from millrace.sources.scratch import materialize
from millrace.sources.tables import create_small_dataframe

FOREST_PARAMS = ForestShape(trees=200, depth=8, fewest_task_rows=35_000)
NUM_FOLDS = 3

_FEATURES = column_features(FEATURES)
_IS_CORRECT_SQL = f"int({ARGMAX_RULE}) = {LABEL_COLUMN}"


@dataclass(frozen=True)
class TrainingSet:
    """Complete applications with their train/test assignment in `side`."""

    rows: DataFrame
    split: Split
    seed: int

    @classmethod
    def prepare(cls, applications: DataFrame, seed: int = DEFAULT_SEED) -> TrainingSet:
        """Create a stratified 80/20 split. Raises `ModelError` if the training set is missing a class."""
        split = stratified_split(
            usable(applications), ID_COLUMN, col(LABEL_COLUMN), seed
        )
        require_both_classes(
            split.train_sizes, "the train side of the credit applications"
        )
        return cls(
            filter_complete(applications).withColumn("side", split.side), split, seed
        )

    def fit(self, balanced: bool = False) -> Forest:
        """Fit a forest on the full training set. If `balanced`, give both classes equal total weight."""
        return self._fit_on(on_side(self.rows, TRAIN), self.split.train_rows, balanced)

    def test_outcomes(self, forest: Forest) -> DataFrame:
        """Score the test set and materialize the result so that multiple metrics share one scoring pass."""
        return to_outcomes(
            materialize(
                score(forest, on_side(self.rows, TEST)).select(
                    LABEL_COLUMN, "probability"
                )
            ),
            LABEL_COLUMN,
        )

    def right_out_of_fold(self) -> int:
        """Count the correct out-of-fold predictions from k-fold cross-validation on the training set."""
        train_df = on_side(self.rows, TRAIN)
        fold = pmod(draw(self.seed, "fold", ID_COLUMN), lit(NUM_FOLDS))
        fold_sizes = dict(train_df.groupBy(fold).count().collect())

        def count_correct(fold_id: int) -> int:
            # In a very small dataset, all rows may fall in one fold, leaving none to train on.
            if not (train_count := self.split.train_rows - fold_sizes[fold_id]):
                return 0
            forest = self._fit_on(train_df.filter(fold != fold_id), train_count)
            return (
                to_outcomes(
                    score(forest, train_df.filter(fold == fold_id)), LABEL_COLUMN
                )
                .filter(_IS_CORRECT_SQL)
                .count()
            )

        return sum(
            run_together(
                train_df.sparkSession,
                *(partial(count_correct, fold_id) for fold_id in fold_sizes),
            )
        )

    def _fit_on(
        self, train_df: DataFrame, row_count: int, balanced: bool = False
    ) -> Forest:
        weight = (
            balanced_weight(LABEL_COLUMN, self.split.train_sizes) if balanced else None
        )
        return fit_forest(
            train_df,
            _FEATURES,
            LABEL_COLUMN,
            FOREST_PARAMS,
            seed=self.seed,
            identity=[ID_COLUMN],
            row_count=row_count,
            weight=weight,
        )


def score(forest: Forest, applications: DataFrame) -> DataFrame:
    """Add the `probability` of default to complete applications."""
    return forest.score(applications, _FEATURES)


def rank_feature_importances(dataset: TrainingSet, forest: Forest) -> DataFrame:
    """Rank features by descending importance, breaking ties by name."""
    ranked = sorted(
        forest.importances().items(), key=lambda feature: (-feature[1], feature[0])
    )
    return create_small_dataframe(
        dataset.rows.sparkSession,
        [
            (name, dataset.split.train_rows, importance, rank)
            for rank, (name, importance) in enumerate(ranked, 1)
        ],
        {
            "feature": "string",
            "train_rows": "bigint",
            "importance": "double",
            "importance_rank": "int",
        },
    )


def estimate_accuracy(
    split: Split, out_of_fold_correct: int, test_outcomes: DataFrame
) -> DataFrame:
    """Return one row with the cross-validation, majority-class baseline and test accuracies.

    Spark does not expose each tree's bootstrap sample, so k-fold cross-validation replaces an out-of-bag estimate.
    """
    return test_outcomes.selectExpr(
        "'k_fold' AS method",
        f"{split.train_rows}L AS train_rows",
        f"{split.test_rows}L AS test_rows",
        f"{out_of_fold_correct}L AS correct",
        f"{out_of_fold_correct} / {split.train_rows} AS accuracy",
        f"{max(split.train_sizes.values())} / {split.train_rows} AS baseline_accuracy",
        f"count_if({_IS_CORRECT_SQL}) / {split.test_rows} AS test_accuracy",
    )
