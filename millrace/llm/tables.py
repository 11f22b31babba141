"""Schemas and readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.tables import read_parquet, table_path

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
LABELS_SCHEMA = {"doc_id": "bigint", "quality": "bigint"}
CONVERSATIONS_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "documents"), DOCUMENTS_SCHEMA)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of the documents: a `quality` of 1 is good and 0 is bad."""
    return read_parquet(spark, table_path(data_dir, "labels"), LABELS_SCHEMA)


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(
        spark, table_path(data_dir, "conversations"), CONVERSATIONS_SCHEMA
    )
