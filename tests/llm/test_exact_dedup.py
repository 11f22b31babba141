"""Test exact deduplication against a pure Python reference implementation."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from millrace.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_frequent_digests,
    text_digest,
)
from tests.llm.corpus import (
    assert_passes_columns_through,
    documents,
    make_numbered_documents,
    make_edge_case_rows,
    with_colliding_columns,
)
from tests.support import collect_sorted

HOT_KEY_TEXTS = ["hot  text", "hot\ttext", "hot \r\n text"]
TEXTS = [
    HOT_KEY_TEXTS[n % 9 // 3] if n % 3 == 0 else f"text {n // 4}" for n in range(300)
]
ROWS = [
    (doc_id, text, None, None, 0)
    for doc_id, text in enumerate([*TEXTS, " hot text", "Hot text"])
] + make_edge_case_rows()


def expected_duplicate_groups():
    ids_by_digest = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        ids_by_digest[
            hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
            ).hexdigest()
        ].append(doc_id)
    return {
        digest: sorted(ids, key=lambda x: (x is None, x))
        for digest, ids in ids_by_digest.items()
    }


@pytest.mark.parametrize(
    "heavy_share", [0.001, 0.1, 0.9], ids=["all broadcast", "split", "all shuffled"]
)
def test_result_is_independent_of_hot_key_threshold(spark, heavy_share):
    result = find_exact_duplicates(
        with_colliding_columns(documents(spark, ROWS)), heavy_share
    )
    expected = [
        (doc_id, ids[0], len(ids), doc_id == ids[0], digest)
        for digest, ids in expected_duplicate_groups().items()
        for doc_id in ids
    ]
    assert Counter(collect_sorted(result)) == Counter(expected)


def test_only_verified_frequent_digests_are_broadcast(spark):
    digests = make_numbered_documents(spark, TEXTS).select(
        "doc_id", text_digest().alias("digest")
    )
    assert collect_sorted(
        find_frequent_digests(digests, 0.1), "keep_id", "group_size"
    ) == [(0, 100)]


def test_deduplication_keeps_one_full_row_per_text(spark):
    deduplicated_df = drop_exact_duplicates(
        with_colliding_columns(documents(spark, ROWS)), heavy_share=0.005
    )
    assert Counter(collect_sorted(deduplicated_df, "doc_id")) == Counter(
        (ids[0],) for ids in expected_duplicate_groups().values()
    )
    assert_passes_columns_through(deduplicated_df)


def test_handles_empty_input(spark):
    assert (
        find_exact_duplicates(make_numbered_documents(spark, [])).count()
        == drop_exact_duplicates(make_numbered_documents(spark, [])).count()
        == 0
    )
