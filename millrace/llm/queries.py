"""Queries that apply each corpus operator to a full table in a data folder, returning one row per document or piece."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from millrace.llm import recipe
from millrace.llm.columns import text_or_empty
from millrace.llm.curriculum import to_training_order
from millrace.llm.exact_dedup import find_exact_duplicates
from millrace.llm.language import fit_language_model, identify_languages
from millrace.llm.line_dedup import remove_repeated_lines
from millrace.llm.near_dedup import find_near_duplicates
from millrace.llm.packing import pack_pieces
from millrace.llm.quality_ranker import classify_quality
from millrace.llm.quality_rules import apply_quality_rules
from millrace.llm.sharding import assign_shards
from millrace.llm.tables import read_documents, read_labels
from millrace.operators.numbering import with_sequential_key
from millrace.sources.scratch import materialize


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and language spans. One third of the documents is `held_out` from training."""
    docs = read_documents(spark, folder)
    held_out = _fold_id(3).eqNullSafe(1)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the first one with the same whitespace-normalized text, with the size of that group."""
    return find_exact_duplicates(read_documents(spark, folder))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text checksum and its position in 16 shuffled shards of roughly equal byte size."""
    docs = read_documents(spark, folder).select(
        "doc_id", "text", crc32(text_or_empty()).alias("text_crc32")
    )
    return assign_shards(docs, shards=16).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document passes the fixed quality rules and the isolation forest outlier check."""
    results = apply_quality_rules(
        read_documents(spark, folder), read_labels(spark, folder)
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly", "threshold"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove three-line passages that occur earlier in the corpus, and return each text with its removed line spans."""
    return remove_repeated_lines(read_documents(spark, folder).select("doc_id", "text"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the curriculum uses from each document and the first training step that reads it."""
    docs = read_documents(spark, folder).select("doc_id", "text", "source")
    scheduled = materialize(recipe.apply_curriculum(docs).drop("text"))
    steps = with_sequential_key(
        to_training_order(scheduled), "step", ["position", "source"], first=0
    )
    usage = steps.groupBy("doc_id").agg(
        F.sum("size").alias("taken"), F.min("step").alias("first_step")
    )
    mix = scheduled.join(usage, "doc_id", "left").fillna(0, "taken")
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "positions",
        "first_step",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality score and class. One fifth of the labels is `held_out` from training."""
    held_out = _fold_id(5).eqNullSafe(0)
    scored = classify_quality(
        read_documents(spark, folder), read_labels(spark, folder).filter(~held_out)
    )
    predicted = col("accepted").cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "strength"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, linking texts whose three-word shingle similarity is at least 85%."""
    return find_near_duplicates(
        read_documents(spark, folder), shingle_words=3, similarity=0.85
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum instead of its token ids."""
    return pack_pieces(
        recipe.tokenize_documents(read_documents(spark, folder)).drop("ids"),
        recipe.SEQUENCE_TOKENS,
    )
