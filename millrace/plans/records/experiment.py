"""Training experiment: optionally clean the records, train and evaluate a model, and log whether it is approved."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millrace.errors import SourceError, explained
from millrace.operators.classes import filter_labelled
from millrace.operators.forest import ForestShape, column_features, fit_forest
from millrace.operators.gate import with_verdict
from millrace.operators.numbering import with_sequential_key
from millrace.operators.splits import (
    DEFAULT_SEED,
    TEST,
    TRAIN,
    on_side,
    stratified_split,
)
from millrace.plans.records.validation import REQUIRED_COLUMNS, drop_incomplete
from millrace.sources.files import SharedPath
from millrace.sources.run_log import RunLog
from millrace.sources.schemas import TABLE_SCHEMAS
from millrace.sources.scratch import scratch_scope
from millrace.sources.tables import read_parquet, create_small_dataframe

LABEL = "rotulo"

# Configuration file keys, and the data status logged for a run with cleaning enabled or disabled.
CLEANING_KEY = "limpar_dados_nulos"
TRAIN_PERCENT_KEY = "tamanho_treino_porcentagem"
DATA_STATUS = {True: "Limpos", False: "Sujos"}

_FEATURES = column_features(REQUIRED_COLUMNS)
_FOREST_PARAMS = ForestShape(trees=10, depth=4)
_COPIES_PER_TASK = 100_000
_COUNT_COLUMNS = ("received", "removed", "kept", "train_rows", "test_rows", "correct")


@dataclass(frozen=True)
class ExperimentConfig:
    """Experiment settings: whether to drop incomplete records, and the percentage of labelled records to train on."""

    cleaning: bool
    train_percent: float

    def __post_init__(self) -> None:
        if not isinstance(self.cleaning, bool):
            raise SourceError(f"{CLEANING_KEY} must be true or false")
        if (
            type(self.train_percent) not in (int, float)
            or not 0 <= self.train_percent <= 100
        ):
            raise SourceError(f"{TRAIN_PERCENT_KEY} must be a number from 0 to 100")

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> ExperimentConfig:
        """Read the settings from a JSON object, ignoring unknown keys."""
        with explained(f"cannot read the configuration {path}", SourceError):
            try:
                settings = SharedPath(spark, path).read_json()
            except (json.JSONDecodeError, UnicodeDecodeError) as error:
                raise SourceError(str(error)) from error
            if not isinstance(settings, dict):
                raise SourceError("it is not a JSON object")
            return cls(settings.get(CLEANING_KEY), settings.get(TRAIN_PERCENT_KEY))


def _build_examples(records: DataFrame) -> DataFrame:
    """Return the features and label of each labelled record, with an `example_id` independent of file layout.

    Both IDs and entire rows can be duplicated, so examples are numbered by column values and then by duplicate
    index. Heavily duplicated rows are expanded across multiple tasks to avoid skew.
    """
    value_columns = [*REQUIRED_COLUMNS, LABEL]
    numeric_df = filter_labelled(records, LABEL).withColumns(
        {name: col(name).try_cast("double") for name in REQUIRED_COLUMNS}
    )
    exploded_df = (
        numeric_df.groupBy(*value_columns)
        .count()
        .selectExpr("*", f"explode(sequence(1L, count, {_COPIES_PER_TASK})) AS first")
        .repartition(*value_columns, "first")
        .selectExpr(
            *value_columns,
            f"explode(sequence(first, least(first + {_COPIES_PER_TASK - 1}, count))) AS copy",
        )
    )
    return with_sequential_key(exploded_df, "example_id", [*value_columns, "copy"])


@scratch_scope()
def _train_and_evaluate(
    records: DataFrame, train_percent: float, seed: int
) -> tuple[int, int, int]:
    """Return the counts of training rows, test rows and correct test predictions. Non-numeric values count as 0."""
    examples_df = _build_examples(records)
    test_fraction = 1 - Fraction(str(train_percent)) / 100
    split = stratified_split(examples_df, "example_id", lit(0), seed, test_fraction)
    split_df = examples_df.withColumn("side", split.side)
    if split.train_rows:
        forest = fit_forest(
            on_side(split_df, TRAIN),
            _FEATURES,
            LABEL,
            _FOREST_PARAMS,
            seed=seed,
            identity=["example_id"],
            row_count=split.train_rows,
        )
        predictions_df = forest.score(on_side(split_df, TEST), _FEATURES)
    else:
        predictions_df = on_side(split_df, TEST).withColumn("probability", lit(0.0))
    return (
        split.train_rows,
        split.test_rows,
        predictions_df.filter(f"int(probability > 0.5) = {LABEL}").count(),
    )


def conduct_experiment(
    records: DataFrame, config: ExperimentConfig, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run an experiment and return one row with its parameters, row counts, test accuracy and approval decision."""
    filter_result = drop_incomplete(records, enabled=config.cleaning)
    counts = (
        filter_result.received,
        filter_result.removed,
        filter_result.kept,
        *_train_and_evaluate(filter_result.rows, config.train_percent, seed),
    )
    schema = {
        CLEANING_KEY: "boolean",
        TRAIN_PERCENT_KEY: "double",
        "seed": "bigint",
        "data_status": "string",
    }
    row = (
        config.cleaning,
        float(config.train_percent),
        seed,
        DATA_STATUS[config.cleaning],
        *counts,
    )
    summary_df = create_small_dataframe(
        records.sparkSession, [row], schema | dict.fromkeys(_COUNT_COLUMNS, "bigint")
    )
    return with_verdict(summary_df, "test_rows")


def run_experiment(
    spark: SparkSession,
    records: str,
    config: str,
    log: str,
    run_name: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the experiment defined in a JSON config file, append the result to the run log and return the entry.

    If `run_name` is omitted, each call is logged as a new run.
    """
    experiment_config = ExperimentConfig.read(spark, config)
    result_df = conduct_experiment(
        read_parquet(spark, records, TABLE_SCHEMAS["cadastros"]),
        experiment_config,
        seed,
    )
    return RunLog(spark, log).record(run_name or uuid.uuid4().hex, result_df)
