"""Tests for sliced windows and the as-of join against pure-Python reference implementations."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from spoolhouse.operators.timeline import (
    Timeline,
    as_of_join,
    next_non_null,
    previous_non_null,
    total_after,
    total_before,
)
from tests.support import sort_rows, collect_sorted


def reference_timeline(rows: list[tuple]) -> list[tuple]:
    expected = []
    for _, group in groupby(sort_rows(rows), key=lambda row: row[0]):
        group = list(group)
        for index, row in enumerate(group):
            preceding = [value for *_, value in group[:index] if value is not None]
            following = [value for *_, value in group[index + 1 :] if value is not None]
            nearest = preceding[-1] if preceding else None, (
                following[0] if following else None
            )
            expected.append((*row, *nearest, sum(preceding), sum(following)))
    return expected


@pytest.mark.parametrize("shape", ["even", "hot keys", "hot copies"])
def test_window_measures_match_reference(frame, request, shape):
    if shape != "even":
        request.getfixturevalue("tiny_hot_keys")
    rng = random.Random(2)
    # Values are mostly null, so some must propagate across several slices.
    rows = [
        (
            rng.choice([1, None, rng.randrange(60)]),
            step,
            rng.choice([*[None] * 9, step]),
        )
        for step in [None, *range(500)]
    ]
    duplicates = rows[:20] + [rows[5]] * (300 if shape == "hot copies" else 0)

    timeline = Timeline.of(
        frame(rows + duplicates, "key int, step int, value int"), ["key"], ["step"]
    )
    assert timeline.is_sliced == (shape != "even")
    assert timeline.has_crowded_point == (shape == "hot copies")

    value = F.col("value")
    annotated = timeline.keep_last().annotate(
        a=previous_non_null(value),
        b=next_non_null(value),
        c=total_before(value),
        d=total_after(value),
    )
    assert collect_sorted(
        annotated.rows, "key", "step", "value", *"abcd"
    ) == reference_timeline(rows)


def test_skewed_key_is_split_into_small_slices(spark):
    df = spark.range(150_000).select(F.greatest("id", F.lit(50_000)).alias("key"), "id")
    sliced_df = Timeline.of(df, ["key"], ["id"]).rows
    max_slice_size = (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_size < 150_000 / 16


@pytest.mark.parametrize("copies", [0, 400])
def test_as_of_join_matches_brute_force_lookup(frame, tiny_hot_keys, copies):
    rng = random.Random(4)

    def sample_key_and_time() -> tuple:
        return rng.choice([1, None, rng.randrange(20)]), rng.choice([None, *range(30)])

    events = [(*sample_key_and_time(), i) for i in range(400)]
    versions = [
        (*sample_key_and_time(), i, rng.choice([None, "x"])) for i in range(200)
    ]
    versions += [(1, 10, 999, "copied")] * copies

    def get_version_as_of(key, time) -> tuple:
        candidates = [
            v for v in versions if None not in (key, time, v[1]) and v[0] == key
        ]
        return max((v for v in candidates if v[1] <= time), default=(None,) * 4)[2:]

    joined_df = as_of_join(
        frame(events, "key int, time int, event int"),
        frame(versions, "key int, time int, version int, label string"),
        ["key"],
        "time",
        tie_break=["version"],
    )
    assert collect_sorted(joined_df) == sort_rows(
        (*event, *get_version_as_of(*event[:2])) for event in events
    )
