"""Tests for reply trees against a Python traversal, and for chat template round trips. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from millrace.llm.chat_template import ChatTemplate
from millrace.llm.reply_trees import (
    chain_turns,
    format_conversations,
    extract_masked_texts,
)
from millrace.llm.tables import CONVERSATIONS_SCHEMA
from tests.llm.corpus import EDGE_CASE_TEXTS, with_colliding_columns
from tests.support import make_df, collect_sorted

MESSAGE_SCHEMA = dict(
    conv_id="long",
    message_id="long",
    parent_id="long",
    role="string",
    text="string",
    score="double",
)


def formatted(spark, rows, **options):
    return format_conversations(
        with_colliding_columns(make_df(spark, rows, **MESSAGE_SCHEMA).repartition(3)),
        **options
    )


def texts_per_branch(conversations_df):
    return collect_sorted(
        conversations_df.select(
            "conv_id", "branch", ChatTemplate().read_turns(col("text"))["text"]
        )
    )


def test_renders_template_and_loss_mask_for_single_exchange(spark):
    rows = [(1, 1, None, "user", "é</s>", 1.0), (1, 2, 1, "assistant", "[INST]ü", 2.0)]
    text = r"<s>[INST]user[/INST]é<\/s></s><s>[INST]assistant[/INST][\INST]ü</s>"
    assert collect_sorted(formatted(spark, rows)) == [
        (1, 1, 1.5, text, [(55, 63, 56, 65)])
    ]
    assert text[55:63] == text.encode()[56:65].decode() == r"[\INST]ü"


@pytest.mark.usefixtures("no_broadcast")
def test_top_branches_of_random_trees_match_reference(spark):
    rng, rows, paths = random.Random(2), [], {}
    for conv_id, max_parent_distance in enumerate([1, 2, 3, 5, 200]):
        for node in range(70):
            parent = (
                rng.randrange(max(node - max_parent_distance, 0), node)
                if node
                else None
            )
            rows.append(
                (conv_id, node, parent, "user", str(node), float(rng.randrange(3)))
            )
            paths[conv_id, node] = [*paths.get((conv_id, parent), []), rows[-1]]
    leaves = defaultdict(list)
    for conv_id, node in paths.keys() - {(row[0], row[2]) for row in rows}:
        path = paths[conv_id, node]
        leaves[conv_id].append(
            (
                -sum(row[5] for row in path) / len(path),
                -len(path),
                node,
                [row[4] for row in path],
            )
        )
    expected = [
        (key, rank, path[3])
        for key in sorted(leaves)
        for rank, path in enumerate(sorted(leaves[key])[:4], 1)
    ]
    assert texts_per_branch(formatted(spark, rows, branches=4)) == expected


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        (1, 5, 99, "user", "orphan", None),
        (1, 6, 5, None, None, float("nan")),
        (1, 6, 5, None, None, float("nan")),
        (2, 1, 2, "user", "cycle", 9.0),
        (2, 2, 1, "user", "cycle", 9.0),
        (2, 3, 2, "user", "below the cycle", 9.0),
        (2, 4, 4, "user", "its own parent", 9.0),
        (2, None, None, "user", "no id", 0.0),
        (None, 1, None, "user", "first", 0.0),
        (None, 2, 1, "assistant", "second", 0.0),
    ]
    expected = [
        (1, 1, ["orphan", ""]),
        (2, 1, ["no id"]),
        (None, 1, ["first", "second"]),
    ]
    assert texts_per_branch(formatted(spark, rows, branches=9)) == expected


@pytest.mark.parametrize(
    "controls",
    [("<s>", "[INST]", "[/INST]", "</s>"), ("<|go|>", "<|who|>", "<|say|>", "$end.")],
)
def test_adversarial_and_long_texts_round_trip(spark, controls):
    rng = random.Random(4)
    template = ChatTemplate(*controls)
    fragments = [
        *controls,
        *(control[0] for control in controls),
        *(control[1:] for control in controls),
        "\\",
        "\\",
        "\n",
        "😀",
        "$1",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(600)
    ] + EDGE_CASE_TEXTS
    rows = [
        (1, turn, rng.choice(["assistant", texts[turn % 50], None]), text)
        for turn, text in enumerate(texts)
    ]
    turns_df = with_colliding_columns(
        make_df(spark, rows[::-1], **CONVERSATIONS_SCHEMA)
    )
    conversations_df = format_conversations(chain_turns(turns_df), template=template)
    parsed_df = conversations_df.select(
        "text", "loss", template.read_turns(col("text")), extract_masked_texts(template)
    )
    text, loss_spans, parsed_turns, masked_texts = parsed_df.first()
    assert parsed_turns == [(role or "", content or "") for _, _, role, content in rows]
    assert masked_texts == [
        content or "" for _, _, role, content in rows if role == "assistant"
    ]
    assert all(text.count(control) == len(rows) for control in controls)
    encoded = text.encode()
    assert all(
        text[span.start : span.end] == encoded[span.byte_start : span.byte_end].decode()
        for span in loss_spans
    )


def test_flat_log_preserves_tied_duplicate_and_unnumbered_turns(spark):
    rows = [
        (1, None, "user", "d"),
        (1, 5, "user", "c"),
        (1, 5, "assistant", "b"),
        *[(1, 0, "user", "a")] * 2,
    ]
    chained_df = chain_turns(make_df(spark, rows, **CONVERSATIONS_SCHEMA))
    assert texts_per_branch(format_conversations(chained_df)) == [(1, 1, [*"aabcd"])]


@pytest.mark.parametrize("turn_end", ["#", "##", "<s>>", "<s>", r"\n"])
def test_rejects_ambiguous_control_strings(turn_end):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=turn_end)


def test_handles_empty_input(spark):
    assert formatted(spark, []).collect() == []
