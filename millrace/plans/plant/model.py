"""Failure prediction model that bundles a scaler, a random forest and an alarm threshold."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from millrace.operators.classes import balanced_weight, require_both_classes
from millrace.operators.forest import Forest, ForestShape, column_features, fit_forest
from millrace.operators.metrics import DEFAULT_THRESHOLD, to_outcomes
from millrace.operators.scaling import Scaler
from millrace.operators.splits import DEFAULT_SEED, TEST, TRAIN, on_side
from millrace.operators.thresholds import (
    DEFAULT_COSTS,
    ErrorCosts,
    find_min_cost_threshold,
    cost_curve,
)
from millrace.plans.plant.samples import ID_COLUMN, LABEL_COLUMN, PreparedSamples
from millrace.sources.model_store import ModelStore
from millrace.sources.schemas import PLANT_SENSORS
from millrace.sources.scratch import materialize

MODEL_NAME = "plant_failure"
_FEATURES = column_features(PLANT_SENSORS)

# Failures are upweighted 200x, so a smaller minimum leaf size would let a leaf overfit to a single failure.
FOREST_PARAMS = ForestShape(trees=100, depth=8, bins=64, smallest_leaf=0.01)


@dataclass(frozen=True)
class FailureModel:
    """Fitted pipeline that predicts failure alarms from raw sensor values."""

    scaler: Scaler
    forest: Forest
    threshold: float = DEFAULT_THRESHOLD

    @classmethod
    def fit(cls, prepared: PreparedSamples, seed: int = DEFAULT_SEED) -> FailureModel:
        """Fit on the training set with balanced class weights. Raises `ModelError` if either class is missing."""
        require_both_classes(
            prepared.split.train_sizes, "the train side of the plant samples"
        )
        forest = fit_forest(
            prepared.scaler.transform(on_side(prepared.rows, TRAIN)),
            _FEATURES,
            LABEL_COLUMN,
            FOREST_PARAMS,
            seed=seed,
            identity=[ID_COLUMN],
            row_count=prepared.split.train_rows,
            weight=balanced_weight(LABEL_COLUMN, prepared.split.train_sizes),
        )
        return cls(prepared.scaler, forest)

    @classmethod
    def load(cls, store: ModelStore) -> FailureModel:
        saved_model = store.load(MODEL_NAME)
        return cls(
            Scaler(saved_model.details["scaler"]),
            saved_model.forest,
            saved_model.details["threshold"],
        )

    def save(self, store: ModelStore) -> None:
        store.save(
            MODEL_NAME,
            self.forest,
            scaler=self.scaler.statistics,
            threshold=self.threshold,
        )

    def score(self, samples_df: DataFrame) -> DataFrame:
        """Score complete samples, replacing the raw sensor columns with `probability`, `threshold` and `alarm`."""
        return (
            self.forest.score(self.scaler.transform(samples_df), _FEATURES)
            .drop(*self.forest.features)
            .withColumn("threshold", lit(self.threshold))
            .selectExpr("*", "int(probability >= threshold) AS alarm")
        )

    def test_outcomes(self, prepared: PreparedSamples) -> DataFrame:
        """Score the test set, materializing the result to avoid rerunning inference for each metric."""
        return to_outcomes(
            materialize(
                self.score(on_side(prepared.rows, TEST)).select(
                    LABEL_COLUMN, "probability"
                )
            ),
            LABEL_COLUMN,
        )

    def tuned(
        self, outcomes_df: DataFrame, costs: ErrorCosts = DEFAULT_COSTS
    ) -> FailureModel:
        """Return a copy of this model with the threshold that minimizes cost on the given outcomes."""
        return replace(
            self,
            threshold=find_min_cost_threshold(cost_curve(outcomes_df, costs=costs))
            .first()
            .best_threshold,
        )
