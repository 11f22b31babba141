"""Read, filter and split credit applications for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.numbers import all_finite
from millrace.operators.classes import filter_labelled
from millrace.operators.rows import union_all
from millrace.operators.splits import (
    DEFAULT_SEED,
    TEST,
    TRAIN,
    on_side,
    stratified_split,
)
from millrace.sources.schemas import TABLE_SCHEMAS
from millrace.sources.tables import read_parquet, write_tables

ID_COLUMN = "proposta_id"
LABEL_COLUMN = "inadimplente"
FEATURES = ("renda_mensal", "score_credito", "emprestimos_ativos")


def read_applications(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, TABLE_SCHEMAS["propostas_credito"])


def filter_complete(applications: DataFrame) -> DataFrame:
    """Keep applications where all three features are finite, as required for scoring."""
    return applications.filter(all_finite(FEATURES))


def usable(applications: DataFrame) -> DataFrame:
    """Keep complete, labelled applications, as required for training."""
    return filter_labelled(filter_complete(applications), LABEL_COLUMN)


def run_credit_split(
    spark: SparkSession, applications: str, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write a stratified 80/20 split of the labelled applications to `<side>/features` and `<side>/labels`.

    Returns the union of the written train and test labels.
    """
    labelled = filter_labelled(read_applications(spark, applications), LABEL_COLUMN)
    split_df = labelled.withColumn(
        "side", stratified_split(labelled, ID_COLUMN, col(LABEL_COLUMN), seed).side
    )
    columns_by_table = {"features": FEATURES, "labels": (LABEL_COLUMN, "side")}
    written_tables = write_tables(
        output,
        {
            f"{side}/{table}": on_side(split_df, side).select(ID_COLUMN, *columns)
            for side in (TRAIN, TEST)
            for table, columns in columns_by_table.items()
        },
    )
    return union_all(written_tables[f"{side}/labels"] for side in (TRAIN, TEST))
