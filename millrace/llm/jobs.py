"""Command-line jobs that read Parquet, apply a corpus operator and write Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.llm import queries, recipe
from millrace.llm.exact_dedup import drop_exact_duplicates
from millrace.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from millrace.llm.packing import assemble_sequences, pack_pieces
from millrace.llm.reply_trees import chain_turns, format_conversations
from millrace.llm.sharding import assign_shards, write_shards
from millrace.llm.tokens import tokenize_into_pieces
from millrace.plans.index import get_query, discover_queries
from millrace.sources.scratch import scratch_scope
from millrace.sources.tables import read_parquet, write_table


@scratch_scope()
def run_query(spark: SparkSession, name: str, data: str, output: str) -> DataFrame:
    """Run the named corpus query on a data directory and write the full result."""
    return write_table(get_query(discover_queries(queries), name)(spark, data), output)


@scratch_scope()
def run_exact_dedup(spark: SparkSession, documents: str, output: str) -> None:
    """Deduplicate on whitespace-normalized text and write the first document of each group."""
    write_table(drop_exact_duplicates(read_parquet(spark, documents)), output)


@scratch_scope()
def run_near_dedup(
    spark: SparkSession,
    documents: str,
    output: str,
    shingle_words: int = 5,
    similarity: float = 0.8,
) -> None:
    """Write the first document of each near-duplicate group."""
    docs = read_parquet(spark, documents)
    write_table(
        drop_near_duplicates(
            docs, find_near_duplicates(docs, shingle_words, similarity)
        ),
        output,
    )


@scratch_scope()
def run_sharding(
    spark: SparkSession, documents: str, output: str, shards: int, seed: int = 0
) -> None:
    """Shuffle documents into shards of roughly equal size. The output directory must not already exist."""
    write_shards(
        assign_shards(read_parquet(spark, documents), shards, seed=seed), output
    )


@scratch_scope()
def run_chat_formatting(
    spark: SparkSession, messages: str, output: str, branches: int = 1
) -> None:
    """Write conversations as text with loss masks. Reads reply trees, or a flat log if `parent_id` is absent."""
    messages_df = read_parquet(spark, messages)
    write_table(
        format_conversations(
            (
                messages_df
                if "parent_id" in messages_df.columns
                else chain_turns(messages_df)
            ),
            branches,
        ),
        output,
    )


@scratch_scope()
def run_packing(
    spark: SparkSession,
    documents: str,
    tokenizer: str,
    output: str,
    end_id: int = recipe.EOD_TOKEN_ID,
    max_tokens: int = recipe.SEQUENCE_TOKENS,
) -> None:
    """Tokenize documents and write packed training sequences, one row per sequence."""
    pieces = tokenize_into_pieces(
        read_parquet(spark, documents), tokenizer, end_id, max_tokens
    )
    write_table(assemble_sequences(pack_pieces(pieces, max_tokens)), output)


JOBS = {
    "query": run_query,
    "drop-copies": run_exact_dedup,
    "drop-near-copies": run_near_dedup,
    "shard": run_sharding,
    "format-chats": run_chat_formatting,
    "pack": run_packing,
}
