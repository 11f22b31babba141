"""Sensor sample preprocessing. Samples are split before any fitting to prevent test data leakage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.numbers import all_finite
from millrace.operators.classes import filter_labelled
from millrace.operators.scaling import Scaler
from millrace.operators.splits import (
    DEFAULT_SEED,
    TRAIN,
    Split,
    on_side,
    stratified_split,
)
from millrace.sources.schemas import PLANT_SENSORS, TABLE_SCHEMAS
from millrace.sources.tables import read_parquet

ID_COLUMN = "amostra_id"
LABEL_COLUMN = "falha"


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, TABLE_SCHEMAS["amostras_planta"])


def filter_complete(samples_df: DataFrame) -> DataFrame:
    """Return the samples that have a finite value for every sensor."""
    return samples_df.filter(all_finite(PLANT_SENSORS))


@dataclass(frozen=True)
class PreparedSamples:
    """Complete, unscaled samples with their split assignment (`side`), and a scaler fitted on the training set."""

    rows: DataFrame
    split: Split
    scaler: Scaler


def prepare_samples(samples_df: DataFrame, seed: int = DEFAULT_SEED) -> PreparedSamples:
    """Create a stratified 80/20 split of the complete, labelled samples and fit the scaler on the training set."""
    split = stratified_split(
        filter_labelled(filter_complete(samples_df), LABEL_COLUMN),
        ID_COLUMN,
        col(LABEL_COLUMN),
        seed,
    )
    split_df = filter_complete(samples_df).select(
        ID_COLUMN, LABEL_COLUMN, split.side.alias("side"), *PLANT_SENSORS
    )
    return PreparedSamples(
        split_df, split, Scaler.fit(on_side(split_df, TRAIN), PLANT_SENSORS)
    )
