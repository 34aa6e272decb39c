"""Tests for containment search against a brute-force comparison of all document-item pairs."""

import random

import pytest
import regex

from spoolhouse.llm.decontamination import ContainmentSearch
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    shingles_of,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import sort_rows, get_physical_plan, collect_sorted

ITEM_SCHEMA = "item_id long, text string"


def brute_force_matches(documents, items, percent: int) -> list[tuple]:
    def build_shingle_sets(rows):
        tokenize = regex.compile(r"[\pL\pM\pN]+").findall
        return [
            (key, shingles_of(tokenize((text or "").lower()))) for key, text in rows
        ]

    shingled_items = build_shingle_sets(items)
    return sort_rows(
        {
            (
                doc_id,
                item_id,
                len(item_shingles),
                len(item_shingles & doc_shingles),
                len(item_shingles & doc_shingles) / len(item_shingles),
            )
            for doc_id, doc_shingles in build_shingle_sets(documents)
            for item_id, item_shingles in shingled_items
            if item_shingles
            and 100 * len(item_shingles & doc_shingles) >= percent * len(item_shingles)
        }
    )


@pytest.mark.parametrize("percent", [50, 75])
def test_finds_exact_and_edited_items_across_document_sizes(
    frame, either_join, percent
):
    rng = random.Random(percent)
    items = [(item_id, prose(rng, rng.randint(14, 120))) for item_id in range(30)]
    texts = [prose(rng, rng.choice([0, 5, 300, 4000])) for _ in range(200)]
    for doc_id in range(160):
        texts[doc_id] += " " + apply_random_edits(
            rng, rng.choice(items)[1], rng.randint(0, 7)
        )
    documents = list(enumerate(texts))

    matches = ContainmentSearch(percent).matches(
        frame(documents, DOCUMENT_SCHEMA), frame(items, ITEM_SCHEMA)
    )
    assert collect_sorted(matches) == brute_force_matches(documents, items, percent)
    assert 50 < matches.count() < 160 and not uses_python_udf(
        get_physical_plan(matches)
    )


def test_document_containing_entire_benchmark_matches_all_items(frame):
    rng = random.Random(4)
    items = [(item_id, prose(rng, 30)) for item_id in range(3000)]
    documents = frame(
        [(1, "\n".join(text for _, text in items)), (2, prose(rng, 500))],
        DOCUMENT_SCHEMA,
    )
    matches = ContainmentSearch().matches(documents, frame(items, ITEM_SCHEMA))
    assert collect_sorted(matches, "doc_id", "item_id") == [
        (1, item_id) for item_id in range(3000)
    ]


def test_boilerplate_matches_as_item_without_extra_candidates(frame, monkeypatch):
    rng = random.Random(5)
    candidate_counts = []
    original_verify = ContainmentSearch._verify
    boilerplate = prose(rng, 30)
    items = [
        (0, boilerplate),
        *[(item_id, f"{boilerplate} {prose(rng, 30)}") for item_id in range(1, 100)],
    ]
    documents = [
        (doc_id, f"{boilerplate} {prose(rng, 60)}") for doc_id in range(50)
    ] + [items[77]]

    def verify_spy(search, candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(search, candidates, *args)

    monkeypatch.setattr(ContainmentSearch, "_verify", verify_spy)
    matches = ContainmentSearch().matches(
        frame(documents, DOCUMENT_SCHEMA), frame(items, ITEM_SCHEMA)
    )
    assert collect_sorted(matches) == brute_force_matches(
        documents, items, 75
    ) and candidate_counts == [52]


def test_matches_and_drops_only_contaminated_rows_with_null_or_duplicate_ids(
    frame, either_join
):
    question = "Which of the seven valves closes first, and why?"
    contaminated_rows = [
        (None, question.upper()),
        (3, f"Quiz:\n{question.replace(' ', ' - ')}"),
    ] * 2
    items = [
        (1, question),
        (1, question),
        (None, question),
        (2, None),
        (3, "?!"),
        (4, "words"),
    ]
    documents = with_conflicting_columns(
        frame, make_edge_case_rows() + contaminated_rows
    )
    benchmark = frame(items, ITEM_SCHEMA)

    search = ContainmentSearch()
    pairs = collect_sorted(search.matches(documents, benchmark), "doc_id", "item_id")
    assert pairs == [(None, None), (None, 1), (3, None), (3, 1)]
    clean_df = search.drop_contaminated(documents, benchmark)
    assert collect_sorted(clean_df) == collect_sorted(
        with_conflicting_columns(frame, make_edge_case_rows())
    )


def test_item_shorter_than_shingle_width_requires_full_document_match(frame):
    documents = frame(
        [(1, "Forty two."), (2, "it is forty two at last, they say")], DOCUMENT_SCHEMA
    )
    matches = ContainmentSearch().matches(
        documents, frame([(7, "forty two")], ITEM_SCHEMA)
    )
    assert collect_sorted(matches) == [(1, 7, 1, 1, 1.0)]


def test_empty_inputs_produce_no_matches(frame):
    rows = [(1, "one two three four five six")]
    search = ContainmentSearch()
    assert (
        search.matches(frame([], DOCUMENT_SCHEMA), frame(rows, ITEM_SCHEMA)).collect()
        == []
    )
    assert (
        collect_sorted(
            search.drop_contaminated(
                frame(rows, DOCUMENT_SCHEMA), frame([], ITEM_SCHEMA)
            )
        )
        == rows
    )
