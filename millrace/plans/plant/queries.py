"""Plant queries over a data directory containing `amostras_planta`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.classes import balanced_weight, count_by_class, filter_labelled
from millrace.plans.plant.job import run_plant_failure, run_plant_split
from millrace.plans.plant.model import FailureModel
from millrace.plans.plant.samples import (
    ID_COLUMN,
    LABEL_COLUMN,
    prepare_samples,
    read_samples,
)
from millrace.sources.scratch import create_scratch_folder
from millrace.sources.tables import table_path


def _path(data_dir: str) -> str:
    return table_path(data_dir, "amostras_planta")


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_samples(spark, _path(data_dir))


def plant_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled sample with a class weight that balances failures and normal operation."""
    labelled_df = filter_labelled(_load_samples(spark, data_dir), LABEL_COLUMN)
    return labelled_df.select(
        ID_COLUMN,
        LABEL_COLUMN,
        balanced_weight(LABEL_COLUMN, count_by_class(labelled_df, LABEL_COLUMN)).alias(
            "weight"
        ),
    )


def plant_split_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the split job, which also saves its scaler, and return both sets standardized with training statistics."""
    return run_plant_split(
        spark, _path(data_dir), create_scratch_folder(spark, "plant")
    )


def plant_failure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the failure job end to end and return the saved report."""
    return run_plant_failure(
        spark, _path(data_dir), create_scratch_folder(spark, "plant")
    )
