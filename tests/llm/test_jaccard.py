"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spoolhouse.llm import set_relations
from spoolhouse.llm.arrays import lengths_to_offsets
from spoolhouse.llm.jaccard import JaccardJoin
from spoolhouse.llm.shingle_sets import distinct_shingles
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    shingles_of,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted


def meets_jaccard_threshold(left: set, right: set, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_clusters(rows, percent: int = 75) -> list[tuple]:
    sets = {
        doc_id: shingles_of(split_words(text))
        for doc_id, text in rows
        if doc_id is not None
    }
    neighbors = {
        a: [
            b
            for b in sets
            if a != b and meets_jaccard_threshold(sets[a], sets[b], percent)
        ]
        for a in sets
    }
    component_ids = {}
    for root_id in sorted(sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                stack += neighbors[doc_id]
    return [
        (doc_id, len(sets[doc_id]), component_ids[doc_id], len(neighbors[doc_id]))
        for doc_id in sorted(sets)
    ]


def as_sets(sets: list[set]) -> set_relations.Sets:
    sizes = np.array([len(values) for values in sets])
    flat_values = np.array(
        [value for values in sets for value in sorted(values)], np.int64
    )
    return set_relations.Sets(sizes, flat_values, lengths_to_offsets(sizes))


@given(st.lists(st.text("abAB \n\x0b ", max_size=30), min_size=1), st.integers(1, 5))
def test_hashed_shingles_preserve_set_sizes_and_overlaps(texts, width):
    hashes, offsets = distinct_shingles(pa.array(texts), width)
    hashed = [set(part) for part in np.split(hashes, offsets[1:-1])]
    expected = [shingles_of(split_words(text), width) for text in texts]
    assert np.diff(offsets).tolist() == [len(shingles) for shingles in expected]
    assert [len(hashed[0] & other) for other in hashed] == [
        len(expected[0] & other) for other in expected
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=14),
    st.sampled_from([30, 50, 75, 100]),
    st.data(),
)
def test_index_skipping_finds_all_similar_sets(sets, percent, data):
    num_indexed = data.draw(st.integers(1, len(sets)))
    matches = dict(
        set_relations.find_similar_sets(
            as_sets(sets), num_indexed, range(len(sets)), percent
        )
    )
    for set_id, probe_set in enumerate(sets):
        other_ids = [other_id for other_id in range(num_indexed) if other_id != set_id]
        expected = [
            other_id
            for other_id in other_ids
            if meets_jaccard_threshold(probe_set, sets[other_id], percent)
        ]
        assert list(matches.get(set_id, [])) == expected


def test_index_skips_rest_of_block_once_position_filter_fails():
    early_overlap = {*range(10, 30)}
    late_overlap = {*range(5, 11), *range(40, 54)}
    index = set_relations.SkippingIndex(as_sets([late_overlap, early_overlap]), 75)
    assert index.candidates(np.arange(10, 30), 20).tolist() == [False, True]


def test_near_duplicates_derive_matches_without_reprobing_index(monkeypatch):
    original_candidates = set_relations.SkippingIndex.candidates
    probe_calls = []
    monkeypatch.setattr(
        set_relations.SkippingIndex,
        "candidates",
        lambda *args: probe_calls.append(1) or original_candidates(*args),
    )
    near_duplicates = as_sets([set(range(50)) - {missing} for missing in range(30)])
    matches = list(set_relations.find_similar_sets(near_duplicates, 30, range(30), 75))
    assert (
        len(probe_calls) == 1
        and [len(neighbors) for _, neighbors in matches] == [29] * 30
    )


@pytest.mark.parametrize(("percent", "block_weight"), [(75, 4000), (50, 2**20)])
def test_matches_brute_force_on_clusters_chains_and_boilerplate(
    frame, either_join, tiny_hot_keys, percent, block_weight
):
    rng = random.Random(percent)
    base_text = prose(rng, 120)
    boilerplate = prose(rng, 90)
    texts = [prose(rng, 100)]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [apply_random_edits(rng, base_text, rng.randint(0, 5)) for _ in range(150)]
    texts += [f"{boilerplate} {prose(rng, rng.randint(5, 60))}" for _ in range(80)]
    texts += [prose(rng, rng.randint(1, 9)) for _ in range(60)] + [
        base_text.upper()
    ] * 100
    rows = list(zip(rng.sample(range(-(2**40), 2**40, 1024), len(texts)), texts))

    join = JaccardJoin(percent, block_weight=block_weight)
    expected = brute_force_clusters(rows, percent)
    assert collect_sorted(join.groups(frame(rows, DOCUMENT_SCHEMA))) == expected
    assert collect_sorted(join.components(frame(rows, DOCUMENT_SCHEMA))) == [
        row[:3] for row in expected
    ]


@pytest.fixture
def visits(monkeypatch) -> list[int]:
    """Count each join's cross-block probes: sets sent to a block other than their own."""
    counts, original_tasks = [], JaccardJoin._tasks

    def tasks_spy(join, assigned_df, cross_block_df, scratch):
        counts.append(cross_block_df.count())
        return original_tasks(join, assigned_df, cross_block_df, scratch)

    monkeypatch.setattr(JaccardJoin, "_tasks", tasks_spy)
    return counts


def test_large_near_duplicate_cluster_needs_no_cross_block_probes(frame, visits):
    base_words = prose(random.Random(7), 300).split()
    near_duplicates = [
        [*base_words[: n % 300], f"own{n}", *base_words[n % 300 :]] for n in range(3000)
    ]
    documents_df = frame(enumerate(map(" ".join, near_duplicates)), DOCUMENT_SCHEMA)
    groups_df = JaccardJoin(block_weight=50_000).groups(documents_df)
    assert collect_sorted(groups_df, "component_id", "n_links") == [
        (0, 2999)
    ] * 3000 and visits == [0]


def test_star_cluster_is_connected_without_cross_block_probes(frame, visits):
    rng = random.Random(9)
    base_words, texts = prose(rng, 300).split(), []
    for doc_id in range(2000):
        replacements = {
            position: f"own{doc_id}" for position in rng.sample(range(300), 7)
        }
        texts.append(
            " ".join(
                replacements.get(position, word)
                for position, word in enumerate(base_words)
            )
        )
    sets = [shingles_of(split_words(text)) for text in texts[:100]]
    assert not any(meets_jaccard_threshold(sets[0], other, 75) for other in sets[1:])

    documents_df = frame(enumerate([*texts, " ".join(base_words)]), DOCUMENT_SCHEMA)
    components_df = JaccardJoin(block_weight=50_000).components(documents_df)
    assert collect_sorted(components_df, "component_id") == [
        (0,)
    ] * 2001 and visits == [0]


def test_dominant_cluster_is_split_even_if_it_fits_one_block(frame, visits):
    rng = random.Random(11)
    base_text = prose(rng, 70)
    rows = [
        (doc_id, apply_random_edits(rng, base_text, rng.randint(1, 2)))
        for doc_id in range(900)
    ]
    assert collect_sorted(
        JaccardJoin().groups(frame(rows, DOCUMENT_SCHEMA))
    ) == brute_force_clusters(rows)
    assert visits[0] > len(rows) / 2


def test_similarity_threshold_is_inclusive(frame):
    rows = [(1, "a b c d e f g h"), (2, "a b c d e f g"), (3, "a b c d e f")]
    assert collect_sorted(JaccardJoin().groups(frame(rows, DOCUMENT_SCHEMA))) == [
        (1, 4, 1, 1),
        (2, 3, 1, 1),
        (3, 2, 3, 0),
    ]


def test_clusters_edge_case_rows_and_drops_only_later_duplicates(frame):
    duplicates = [(100, "two words"), (101, make_edge_case_rows()[10][1] + " and more")]
    incomplete_rows = [(102, ""), (103, None), (None, "no id")]
    documents_df = with_conflicting_columns(
        frame, make_edge_case_rows() + incomplete_rows + duplicates
    )
    assert collect_sorted(JaccardJoin().groups(documents_df)) == brute_force_clusters(
        make_edge_case_rows() + incomplete_rows + duplicates
    )
    deduplicated_df = JaccardJoin().keep_one_per_group(documents_df)
    assert collect_sorted(deduplicated_df) == collect_sorted(
        with_conflicting_columns(frame, make_edge_case_rows() + incomplete_rows)
    )


def test_rows_with_duplicate_id_count_as_one_document(frame):
    groups_df = JaccardJoin().groups(
        frame([(1, "this text"), (1, "that text")], DOCUMENT_SCHEMA)
    )
    assert collect_sorted(groups_df) == [(1, 1, 1, 0)]


def test_empty_input_returns_no_rows(frame):
    assert JaccardJoin().groups(frame([], DOCUMENT_SCHEMA)).collect() == []
