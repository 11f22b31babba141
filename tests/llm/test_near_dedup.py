"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.components import connected_components
from millrace.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    prune_large_groups,
)
from millrace.llm.odd_sketch import (
    NUM_PERMUTATIONS,
    SKETCH_BITS,
    SketchScheme,
    pairwise_hamming_distances,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passes_columns_through,
    documents,
    make_numbered_documents,
    make_edge_case_rows,
    generate_prose,
    with_colliding_columns,
    split_words,
)
from tests.support import make_df, collect_sorted


def shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def reference_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_word_sequence(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


def brute_force_duplicate_groups(texts, width, threshold_pct):
    shingle_sets = [shingles(text, width) for text in texts]
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in itertools.combinations(range(len(shingle_sets)), 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    labels = reference_connected_components(len(texts), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def with_boilerplate(index, num_unique_words):
    return f"{make_word_sequence(0, 80)} {make_word_sequence(100 * (index + 1), 100 * (index + 1) + num_unique_words)}"


@pytest.mark.parametrize(
    ("width", "percent", "tile_side"),
    [(3, 85, 500), (5, 80, 12)],
    ids=["whole", "tiled"],
)
@pytest.mark.usefixtures("no_broadcast")
def test_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, width, percent, tile_side
):
    cluster = [
        apply_random_edits(generate_prose("crowd", 120), i % 9, i) for i in range(150)
    ]
    chain = [make_word_sequence(6 * step, 100 + 6 * step) for step in range(30)]
    borderline = [
        make_word_sequence(start, start + size + width - 1)
        for start, size in [(1_000, 100), (1_000, percent)]
    ]
    borderline += [
        make_word_sequence(start, start + size + width - 1)
        for start, size in [(2_000, 100), (2_000, percent - 1)]
    ]
    other_texts = [generate_prose(i) for i in range(60)] + [
        "TWO WORDS",
        "É",
        "é",
        apply_random_edits(EDGE_CASE_TEXTS[-1], 200, 0),
    ]
    texts = cluster + chain + borderline + other_texts + EDGE_CASE_TEXTS * 2
    random.Random(0).shuffle(texts)

    result_df = find_near_duplicates(
        make_numbered_documents(spark, texts), width, percent / 100, tile_side=tile_side
    )
    assert collect_sorted(result_df) == brute_force_duplicate_groups(
        texts, width, percent
    )


def test_duplicates_with_shared_boilerplate_match_brute_force(spark):
    texts = [with_boilerplate(i, 30 - i // 8) for i in range(160)]
    texts += [f"{texts[5]} appended", make_word_sequence(0, 80)]
    result_df = find_near_duplicates(make_numbered_documents(spark, texts), tile_side=8)
    assert collect_sorted(result_df) == brute_force_duplicate_groups(texts, 5, 80)


def test_prunes_large_groups_to_members_and_probes_that_can_match(spark):
    # With threshold 0.8 and 80 shared words, a text can match with up to 20 unique words (10 as the smaller of a pair).
    unique_word_counts = {0: 21, 1: 20, 2: 11, 3: 10, 4: 40}
    components = {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 4}
    texts = [
        (doc_id, with_boilerplate(component_id, unique_word_counts[component_id]))
        for doc_id, component_id in components.items()
    ]
    groups = {"mixed": range(6), "hopeless": [0, 1, 2], "small": [0, 4]}
    members = [
        (
            group,
            doc_id,
            80 + unique_word_counts[components[doc_id]],
            components[doc_id],
            len(doc_ids),
            True,
        )
        for group, doc_ids in groups.items()
        for doc_id in doc_ids
    ]
    schema = dict(
        group="string",
        doc_id="long",
        n_shingles="long",
        component="long",
        askers="long",
        asker="boolean",
    )
    pruned_df = prune_large_groups(
        make_df(spark, members, **schema),
        make_df(spark, texts, doc_id="long", text="string"),
        SketchScheme.tuned(1, 0.8, miss_rate=1e-5),
        most_askers=2,
    )
    expected_mixed = [("mixed", 1, False), ("mixed", 2, False), ("mixed", 3, True)]
    assert collect_sorted(pruned_df, "group", "doc_id", "asker") == [
        *expected_mixed,
        ("small", 0, True),
        ("small", 4, True),
    ]


@pytest.mark.parametrize("similarity", [0.8, 0.9, 0.98])
def test_hamming_distance_estimates_jaccard_similarity(similarity):
    scheme = SketchScheme.tuned(1, similarity, miss_rate=1e-5)
    full_sketches, prefix_sketches = (
        scheme.sketch(
            pa.array(
                [
                    make_word_sequence(1_000 * pair, 1_000 * pair + size)
                    for pair in range(200)
                ]
            )
        )
        for size in (500, round(500 * similarity))
    )
    distances = pairwise_hamming_distances(
        full_sketches["sketch"], prefix_sketches["sketch"]
    )
    estimates = 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(
        1 - 2 * distances.diagonal() / SKETCH_BITS
    )
    assert estimates.mean() == pytest.approx(similarity, abs=0.005)
    assert estimates.std() < 1.3 * np.sqrt(
        similarity * (1 - similarity) / NUM_PERMUTATIONS
    )
    assert ((distances <= scheme.most_differing_bits) == np.eye(200)).all()
    assert all(
        set(a) & set(b)
        for a, b in zip(
            full_sketches["buckets"].to_pylist(), prefix_sketches["buckets"].to_pylist()
        )
    )


def test_connected_components_on_long_chains_and_random_edges(spark):
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(300, 600), 300)
    edges = [
        *itertools.pairwise(range(300)),
        *itertools.pairwise(shuffled_nodes),
        (7, 7),
        (0, 1),
    ]
    edges += [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(170)]
    result_df = connected_components(
        make_df(spark, edges, one="bigint", other="bigint")
    )
    labels = reference_connected_components(900, edges)
    assert collect_sorted(result_df) == [
        (node, label) for node, label in enumerate(labels) if node > label
    ]


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    duplicate_rows = [
        (5, generate_prose("unnamed"), None, None, 0),
        (2_001, generate_prose("shared 1"), None, None, 0),
    ]
    docs_df = with_colliding_columns(
        documents(
            spark,
            make_edge_case_rows()
            + duplicate_rows
            + [(2_002, generate_prose("shared 2"), None, None, 0)],
        )
    )
    groups_df = find_near_duplicates(docs_df)
    assert groups_df.count() == len(make_edge_case_rows()) + 3
    dropped = collect_sorted(groups_df.filter("NOT kept"), "doc_id", "component_id")
    assert dropped == [(1_005, 1_004), (2_001, 2_000), (2_002, 2_000)]
    deduplicated_df = drop_near_duplicates(docs_df, groups_df)
    non_null_ids = sorted(
        {row[0] for row in make_edge_case_rows()} - {None, 1_005} | {5}
    )
    assert [doc_id for (doc_id,) in collect_sorted(deduplicated_df, "doc_id")] == [
        *non_null_ids,
        None,
        None,
    ]
    assert_passes_columns_through(deduplicated_df)


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_numbered_documents(spark, [])).collect() == []
