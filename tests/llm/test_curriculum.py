"""Test source mixing: targets against hand-computed values, and positions against the schedule's integral."""

from collections import defaultdict

import pytest

from millrace.errors import JobError
from millrace.llm.curriculum import (
    CONSTANT_SCHEDULE,
    build_cyclic_curriculum,
    to_training_order,
    schedule_documents,
)
from millrace.session import SHUFFLE_PARTITIONS_KEY, using_settings
from millrace.sources.scratch import materialize
from tests.llm.corpus import (
    assert_passes_columns_through,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    split_words,
)
from tests.support import make_df, physical_plan, collect_sorted


def make_source_documents(spark, documents_per_source, num_words=10):
    names = [name for name, count in documents_per_source.items() for _ in range(count)]
    return documents(
        spark,
        [
            (doc_id, "word " * num_words, None, name, 0)
            for doc_id, name in enumerate(names)
        ],
    )


def make_curriculum(spark, *entries):
    return make_df(
        spark, entries, source="string", weight="double", schedule="array<double>"
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = make_source_documents(
        spark, dict.fromkeys([None, "😀", "￿", "b", "B", ""], 1)
    )
    curriculum = build_cyclic_curriculum(
        docs,
        [
            (3, CONSTANT_SCHEDULE),
            (1, CONSTANT_SCHEDULE),
            (2, CONSTANT_SCHEDULE),
            (5, CONSTANT_SCHEDULE),
        ],
    )
    assert collect_sorted(curriculum, "source", "weight") == [
        ("", 3),
        ("B", 1),
        ("b", 2),
        ("￿", 5),
        ("😀", 3),
        (None, 1),
    ]


def test_redistributes_excess_budget_from_capped_sources(spark):
    # The budget is 3,000 words. Capping a at 200 pushes b over its cap of 800; c and null split the other 2,000 at 2:1.
    docs = make_source_documents(
        spark, {"a": 10, "b": 40, "c": 90, None: 50, "unnamed": 10}
    )
    curriculum = make_curriculum(
        spark,
        *(
            (name, weight, CONSTANT_SCHEDULE)
            for name, weight in zip([*"abc", None], [3.0, 2.0, 2.0, 1.0])
        )
    )
    scheduled_words = defaultdict(int)
    for row in schedule_documents(docs, curriculum, budget=1.5).collect():
        scheduled_words[
            row.source, row.source_size, round(row.target, 2)
        ] += row.size * len(row.positions)
    assert scheduled_words == {
        ("a", 100, 200): 200,
        ("b", 400, 800): 800,
        ("c", 900, 1333.33): 1330,
        (None, 500, 666.67): 670,
        ("unnamed", 100, 0): 0,
    }


def test_positions_invert_schedule_integral(spark):
    schedules = {
        "steady": ([2.0, 2.0], lambda t: t),
        "rising": ([0.0, 1.0], lambda t: t * t),
        "early": ([1.0, 0.0, 0.0], lambda t: 4 * t * (1 - t)),
        "late": ([0.0, 0.0, 3.0], lambda t: (2 * t - 1) ** 2),
    }
    curriculum = make_curriculum(
        spark, *((name, 1.0, schedule) for name, (schedule, _) in schedules.items())
    )
    rows = to_training_order(
        schedule_documents(
            make_source_documents(spark, dict.fromkeys(schedules, 40)), curriculum, 1.5
        )
    ).collect()
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    for name, (_, integral) in schedules.items():
        source_rows = [row for row in rows if row.source == name]
        assert [integral(row.position) for row in source_rows] == pytest.approx(
            [(n + 0.5) / 60 for n in range(60)]
        )
        assert [row.epoch for row in source_rows] == [0] * 40 + [1] * 20 and len(
            {row.doc_id for row in source_rows[:40]}
        ) == 40
    assert all(
        (row.position < 0.5) == (row.source == "early")
        for row in rows
        if row.source in ("early", "late")
    )


@pytest.mark.usefixtures("no_broadcast")
def test_edge_case_mixing_is_independent_of_partitioning(spark):
    docs = make_edge_case_documents(spark)
    curriculum = build_cyclic_curriculum(docs, [(3, CONSTANT_SCHEDULE), (1, (0, 1))])
    scheduled = schedule_documents(docs, curriculum, budget=1.5)
    rows = scheduled.collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        row.size == len(split_words(row.text)) for row in rows
    )
    assert all(len(row.positions) <= (2 if row.size else 0) for row in rows)
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(
                sum(row.size * len(row.positions) for row in source_rows)
                - source_rows[0].target
            )
            <= max(r.size for r in source_rows) / 2
        )
    assert_passes_columns_through(
        to_training_order(scheduled), "size", "target", "positions", "position"
    )
    with using_settings(spark, {SHUFFLE_PARTITIONS_KEY: 3}):
        repartitioned_rows = collect_sorted(
            schedule_documents(docs.repartition(5), curriculum, budget=1.5),
            "doc_id",
            "positions",
        )
    assert repartitioned_rows == collect_sorted(scheduled, "doc_id", "positions")


@pytest.mark.usefixtures("no_broadcast")
def test_unused_text_column_is_pruned_before_shuffle(spark):
    docs = materialize(make_source_documents(spark, {"a": 3}))
    plan = physical_plan(
        schedule_documents(
            docs, make_curriculum(spark, ("a", 1.0, CONSTANT_SCHEDULE))
        ).drop("text")
    )
    shuffles = [node for node in plan.split("\n\n") if ") Exchange\n" in node]
    assert shuffles and not any("text#" in node for node in shuffles)


@pytest.mark.parametrize(
    "entries",
    [
        [(-1.0, CONSTANT_SCHEDULE)],
        [(1.0, [0.0, 0.0])],
        [(1.0, [1.0, None])],
        [(1.0, CONSTANT_SCHEDULE)] * 2,
    ],
)
def test_invalid_curriculum_error_includes_source(spark, entries):
    with pytest.raises(JobError, match="'a'"):
        schedule_documents(
            make_source_documents(spark, {"a": 1}),
            make_curriculum(spark, *(("a", *entry) for entry in entries)),
        )


def test_handles_empty_input(spark):
    docs = make_source_documents(spark, {})
    assert (
        to_training_order(
            schedule_documents(
                docs, build_cyclic_curriculum(docs, [(1, CONSTANT_SCHEDULE)])
            )
        ).collect()
        == []
    )
