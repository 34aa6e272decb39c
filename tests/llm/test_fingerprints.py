"""Tests for bottom-k sketches against exact shingle sets."""

import random

import pytest
from pyspark.sql import functions as F

from spoolhouse.llm.fingerprints import BottomKSketcher, sketch_from_hex, sketch_to_hex
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    prose,
    shingles_of,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan, collect_sorted


def collect_estimates(
    frame, sketcher: BottomKSketcher, pairs: list[tuple]
) -> list[tuple]:
    pairs_df = frame(pairs, "first string, second string")
    first, second = F.col("first"), F.col("second")
    sketches_df = pairs_df.withColumns(
        {name: sketcher.sketch(F.col(name)) for name in pairs_df.columns}
    )
    return sketches_df.select(
        sketcher.resemblance(first, second),
        sketcher.containment(first, second),
        sketcher.distinct_shingles(first),
    ).collect()


@pytest.mark.parametrize(("words", "tolerance"), [(200, 1e-12), (8000, 0.12)])
def test_estimates_are_exact_below_k_and_approximate_above(frame, words, tolerance):
    tokens = prose(random.Random(words), 2 * words).split()
    token_pairs = [
        (tokens[:words], tokens[shift * words // 4 :][:words]) for shift in range(5)
    ]
    text_pairs = [(" ".join(first), " ".join(second)) for first, second in token_pairs]
    for token_pair, (jaccard, containment, cardinality) in zip(
        token_pairs, collect_estimates(frame, BottomKSketcher(k=512), text_pairs)
    ):
        first, second = map(shingles_of, token_pair)
        assert jaccard == pytest.approx(
            len(first & second) / len(first | second), abs=tolerance
        )
        assert containment == pytest.approx(
            len(first & second) / len(first), abs=tolerance
        )
        assert cardinality == pytest.approx(len(first), rel=tolerance)


def test_blank_texts_match_each_other_and_are_contained_in_any_text(frame):
    pairs = [(None, " "), ("", "word"), ("word", None), ("Few  words", "few\nWORDS")]
    assert collect_estimates(frame, BottomKSketcher(), pairs) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (1, 1, 1),
    ]


def test_null_sketch_returns_null_estimates(frame):
    sketcher = BottomKSketcher()
    null_sketch = F.col("missing")
    empty_sketch = F.col("empty")
    estimates_df = frame([(None, [])], "missing array<long>, empty array<long>").select(
        sketcher.resemblance(empty_sketch, null_sketch),
        sketcher.containment(empty_sketch, null_sketch),
        sketcher.distinct_shingles(null_sketch),
    )
    assert collect_sorted(estimates_df) == [(None, None, None)]


def test_chunking_and_hex_round_trip_preserve_edge_case_sketches(frame):
    sketches_df = BottomKSketcher(part_shingles=10**6).fingerprint(
        with_conflicting_columns(frame, make_edge_case_rows())
    )
    rows = sketches_df.withColumns(
        {
            "from_parts": BottomKSketcher(part_shingles=3).sketch(F.col("text")),
            "from_text": sketch_from_hex(sketch_to_hex(F.col("sketch"))),
        }
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) and not uses_python_udf(
        get_physical_plan(sketches_df)
    )
    for row in rows:
        assert row.sketch == row.from_parts == row.from_text == sorted(set(row.sketch))
        assert len(row.sketch) == min(128, len(shingles_of(split_words(row.text))))


def test_merge_by_key_matches_sketch_of_shingle_union(frame):
    rng = random.Random(2)
    sketcher = BottomKSketcher(k=16, shingle_words=1)
    texts = {
        "a": [prose(rng, 40) for _ in range(9)],
        None: ["x y", "y z"],
        "blank": [None],
    }
    rows = [(key, text) for key in texts for text in texts[key]]
    chunks_df = frame(rows, "_hash string, text string")
    concatenated_df = frame(
        [(key, " ".join(filter(None, texts[key]))) for key in texts], chunks_df.schema
    )
    merged_df = sketcher.merge_by(sketcher.fingerprint(chunks_df), ["_hash"])
    assert collect_sorted(merged_df) == collect_sorted(
        sketcher.fingerprint(concatenated_df), "_hash", "sketch"
    )


def test_empty_input_returns_no_rows(frame):
    assert BottomKSketcher().fingerprint(frame([], DOCUMENT_SCHEMA)).collect() == []
