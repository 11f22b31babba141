"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All stages except the last return
the `documents` schema and drop any extra columns. See each stage's underlying operator for how it handles nulls,
empty and very long texts, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, when

from millrace.llm import recipe
from millrace.llm.curriculum import to_training_order
from millrace.llm.line_dedup import remove_repeated_lines
from millrace.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from millrace.llm.packing import pack_pieces
from millrace.llm.quality_ranker import classify_quality, drop_rejected
from millrace.llm.tables import DOCUMENTS_SCHEMA, read_documents, read_labels
from millrace.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels in `sf_dir` and drop the documents it rejects."""
    docs = docs.select(*DOCUMENTS_SCHEMA)
    return drop_rejected(docs, classify_quality(docs, read_labels(spark, sf_dir)))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line passages. Update `n_chars` for modified documents, or drop them if no words remain."""
    is_unchanged = col("n_removed_lines") == 0
    deduped_df = remove_repeated_lines(docs.select(*DOCUMENTS_SCHEMA)).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    n_chars = when(is_unchanged, col("n_chars")).otherwise(char_length("text"))
    return deduped_df.withColumn("n_chars", n_chars).select(*DOCUMENTS_SCHEMA)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity of at least 80%), keeping the smallest id per cluster."""
    docs = docs.select(*DOCUMENTS_SCHEMA)
    return drop_near_duplicates(
        docs, find_near_duplicates(docs, shingle_words=5, similarity=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in curriculum order, with one row each time a document is sampled (zero to two times)."""
    return to_training_order(
        recipe.apply_curriculum(docs.select(*DOCUMENTS_SCHEMA))
    ).select(*DOCUMENTS_SCHEMA)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and sequence position, ready for `assemble_sequences`."""
    return pack_pieces(recipe.tokenize_documents(docs), recipe.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_passages),
    ("near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
