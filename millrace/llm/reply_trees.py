"""Build conversations from reply trees by formatting each of the best root-to-leaf paths as one training text.

A messages table has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Ancestors are resolved by pointer
doubling on the parent links, so a thread of n replies takes about log2(n) self-joins of narrow rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    asc_nulls_last,
    char_length,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    octet_length,
    row_number,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from millrace.llm.chat_template import ChatTemplate
from millrace.llm.columns import let, text_or_empty
from millrace.operators.rows import first_per_key, top_n_per_key, union_all
from millrace.sources.scratch import materialize


def chain_turns(turns: DataFrame) -> DataFrame:
    """Convert a flat log of `conv_id`, `turn`, `role` and `text` to messages, each replying to the previous row.

    Null turns sort last, and ties are broken by role and text. All rows are kept, including duplicates.
    """
    window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), text_or_empty("role"), text_or_empty()
    )
    numbered = turns.select(
        "conv_id", row_number().over(window).alias("message_id"), "role", "text"
    )
    return numbered.selectExpr(
        "*", "nullif(message_id - 1, 0) AS parent_id", "double(NULL) AS score"
    )


def _node_key(id_column: str) -> Column:
    """Build a message join key that matches even when `conv_id` is null."""
    return struct("conv_id", col(id_column).alias("id"))


def _build_ancestor_levels(edges: DataFrame) -> list[DataFrame]:
    """Build the pointer-doubling levels, where `above` in level k is the ancestor 2^k steps up, if any.

    Level k holds the nodes that have not reached a root after k - 1 doublings. `n_turns` and `total` are the
    cumulative path length and score. In a tree, every doubling resolves at least one node, so if none is resolved,
    only cycles remain.
    """
    levels = [edges]
    resolved = []
    previous_count = None
    while (
        count := (unresolved := levels[-1].filter("above IS NOT NULL")).count()
    ) not in (0, previous_count):
        ancestors = union_all([*resolved, levels[-1]]).toDF(
            "above", "beyond", "more_turns", "more_total"
        )
        next_level = unresolved.join(ancestors, "above", "left").selectExpr(
            "node",
            "beyond AS above",
            "n_turns + coalesce(more_turns, 0) AS n_turns",
            "total + coalesce(more_total, 0) AS total",
        )
        resolved.append(levels[-1].filter("above IS NULL"))
        levels.append(materialize(next_level))
        previous_count = count
    return levels


def _expand_paths(leaves: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Use binary lifting to list every `node` on each leaf-to-root path, with its `height` above the leaf."""
    path = leaves.withColumn("height", lit(0))
    for power in reversed(range(len(levels) - 1)):
        ancestors = levels[power].filter("above IS NOT NULL").select("node", "above")
        node_and_ancestor = f"array(struct(node, height), struct(above AS node, height + {2**power} AS height))"
        exploded = expr(
            f"inline(filter({node_and_ancestor}, step -> step.node IS NOT NULL))"
        )
        path = path.join(ancestors, "node", "left").select("branch", "score", exploded)
    return path


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Select the turns on the top root-to-leaf paths of each conversation, ranking paths by mean score.

    Returns `conv_id`, a one-based `branch`, its `score`, and each turn's `height` (0 at the leaf), `role` and `text`.
    """
    deduplicated = first_per_key(
        messages.select(
            _node_key("message_id").alias("node"),
            "conv_id",
            "parent_id",
            "role",
            "text",
            "score",
        ),
        ["conv_id", "node"],
        ["parent_id", "role", "text", "score"],
    )
    nodes = materialize(deduplicated)
    edges = nodes.select(
        "node",
        when(col("parent_id").isNotNull(), _node_key("parent_id")).alias("above"),
        lit(1).cast("long").alias("n_turns"),
        expr("if(abs(double(score)) < double('inf'), double(score), 0D) AS total"),
    )
    levels = _build_ancestor_levels(edges)
    reply_counts = edges.groupBy(col("above").alias("node")).count()
    # Use a left join and filter, because Spark would repeat an anti join for every level of the union.
    leaves = (
        union_all(levels)
        .filter("above IS NULL")
        .join(reply_counts, "node", "left")
        .filter("count IS NULL")
    )
    paths = leaves.selectExpr(
        "node.conv_id", "node", "n_turns", "total / n_turns AS score"
    )
    top_paths = top_n_per_key(
        paths, ["conv_id"], [desc("score"), desc("n_turns"), "node"], branches
    )
    turns = _expand_paths(
        top_paths.selectExpr("position AS branch", "score", "node"), levels
    )
    return turns.join(nodes.select("node", "conv_id", "role", "text"), "node").drop(
        "node"
    )


def format_conversations(
    messages: DataFrame,
    branches: int = 1,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
) -> DataFrame:
    """Format each conversation's top `branches` paths as rows of `conv_id`, `branch`, `score`, `text` and `loss`.

    `loss` is the loss mask, with one span over the escaped text of each `loss_role` turn: `start` and `end` in code
    points, and `byte_start` and `byte_end` in UTF-8 bytes, all zero-based and end-exclusive. Score ties are broken by
    longer path, then by smaller leaf message id.

    A null role or text is treated as empty, and a null or non-finite score as 0. Null is a valid conversation id.
    Messages with a null or missing parent are roots, and those with a cycle among their ancestors are excluded.
    Rows are deduplicated by message id. Text is never truncated, so each path must fit in a single value, although
    a whole tree need not. Other columns are dropped, and empty input returns no rows.
    """
    turns = select_best_paths(messages, branches).withColumns(
        {
            "header": template.header(text_or_empty("role")),
            "body": template.escape(text_or_empty()),
        }
    )
    turn_text = concat("header", "body", lit(template.turn_end))
    path_window = Window.partitionBy("conv_id", "branch").orderBy(desc("height"))
    span_fields = []
    for prefix, length_fn in (("", char_length), ("byte_", octet_length)):
        end = F.sum(length_fn(turn_text)).over(path_window) - length_fn(
            lit(template.turn_end)
        )
        span_fields += [
            (end - length_fn("body")).alias(f"{prefix}start"),
            end.alias(f"{prefix}end"),
        ]
    span = when(col("role") == loss_role, struct(*span_fields))
    turn = struct("height", turn_text.alias("text"), span.alias("span"))
    paths = turns.withColumn("turn", turn).groupBy("conv_id", "branch", "score")
    conversations = paths.agg(
        sort_array(collect_list("turn"), asc=False).alias("turns")
    )
    output_columns = {
        "text": array_join("turns.text", ""),
        "loss": array_compact("turns.span"),
    }
    return conversations.withColumns(output_columns).drop("turns")


def extract_masked_texts(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return an array of the original texts covered by the loss mask of a `format_conversations` row."""

    def extract_span(encoded: Column, span: Column) -> Column:
        span_bytes = substring(
            encoded, span["byte_start"] + 1, span["byte_end"] - span["byte_start"]
        )
        return template.unescape(span_bytes.cast("string"))

    return let(
        col("text").cast("binary"),
        lambda encoded: transform("loss", lambda span: extract_span(encoded, span)),
    )
