"""Tests that salted, lookup and range joins match a plain join under every join strategy."""

import random

import pytest
from pyspark.sql import functions as F

from spoolhouse.operators import joins
from spoolhouse.operators.dedupe import subtract_stored_rows
from spoolhouse.operators.intervals import IntervalLookup, range_join
from tests.support import sort_rows, get_physical_plan, position, collect_sorted


@pytest.fixture
def sides(frame):
    keys = [7] * 100 + [None] * 100 + list(range(100))
    left_df = frame([(key, i) for i, key in enumerate(keys)], "key int, number int")
    right_df = frame(
        [(7, "a"), (7, "b"), (8, "c"), (None, "d"), (500, "e")], "key int, label string"
    )
    return left_df, right_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(sides, tiny_hot_keys, how):
    left_df, right_df = sides
    salted_df = joins.salted_join(left_df, right_df, ["key"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_sorted(salted_df) == collect_sorted(
        left_df.join(right_df, "key", how)
    )


def test_salted_join_spreads_duplicate_rows_across_partitions(spark):
    no_aqe_spark = spark.newSession()
    no_aqe_spark.conf.set("spark.sql.adaptive.enabled", "false")
    duplicates_df = no_aqe_spark.range(40_000, numPartitions=16).selectExpr(
        "id div 40000 AS id"
    )
    joined_df = joins.salted_join(
        duplicates_df, no_aqe_spark.range(3).hint("merge"), ["id"]
    )
    sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 40_000 and max(sizes) <= 20_000


def test_salting_is_skipped_without_hot_keys(spark):
    assert "_salt" not in get_physical_plan(
        joins.salted_join(spark.range(50_000), spark.range(9), ["id"])
    )


@pytest.mark.parametrize("bound", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_lookup_join_is_salted_above_broadcast_threshold(
    sides, tiny_hot_keys, monkeypatch, bound
):
    broadcast_df = joins.lookup_join(*sides, ["key"], "left")
    monkeypatch.setattr(joins, bound, 4)
    salted_df = joins.lookup_join(*sides, ["key"], "left")
    assert "_salt" in get_physical_plan(salted_df) and "_salt" not in get_physical_plan(
        broadcast_df
    )
    assert collect_sorted(salted_df) == collect_sorted(broadcast_df)


@pytest.mark.parametrize(("kind", "convert"), [("double", float), ("binary", position)])
def test_range_join_matches_brute_force(frame, kind, convert):
    rng = random.Random(1)
    starts = [rng.randrange(5, 2000) for _ in range(600)]
    intervals = [
        (convert(start), convert(start + rng.choice([-1, 0, 3, 40])))
        for start in starts
    ]
    intervals += [(convert(1), convert(1500))]
    values = [convert(rng.randrange(2100)) for _ in range(400)]

    expected = [(None, None, None)]
    for value in values:
        matches = [
            interval for interval in intervals if interval[0] <= value <= interval[1]
        ]
        expected += [(value, *interval) for interval in matches or [(None, None)]]

    values_df = frame([(value,) for value in [*values, None]], f"value {kind}")
    intervals_df = frame([*intervals, (None, convert(9))], f"low {kind}, high {kind}")
    joined_df = range_join(values_df, "value", intervals_df, "low", "high", "left")
    assert collect_sorted(joined_df) == sort_rows(expected)
    assert "NestedLoop" not in get_physical_plan(joined_df)


@pytest.mark.parametrize("width", [0.0, 2.5])
def test_interval_lookup_join_fallback_matches_inline_lookup(spark, frame, width):
    intervals = [
        (float(start % 7), start % 7 + width, float(20 - start)) for start in range(12)
    ]
    lookup_df = frame(
        [*intervals, (1.0, 1.0, None)], "a double, b double, factor double"
    )
    df = spark.range(25).select(F.nullif(F.col("id") / 2, F.lit(3)).alias("value"))
    inline_lookup, join_lookup = (
        IntervalLookup(lookup_df, "a", "b", "factor", limit) for limit in (128, 2)
    )
    assert inline_lookup.inline_rows and join_lookup.inline_rows is None
    assert collect_sorted(inline_lookup.add_result(df, "value")) == collect_sorted(
        join_lookup.add_result(df, "value")
    )


def test_subtract_stored_rows_returns_multiset_difference(spark, frame):
    df = spark.range(250_000).select(F.when(F.col("id") < 3, F.col("id")).alias("id"))
    remaining_df = subtract_stored_rows(
        df, frame([(None,), (None,), (1,), (2,), (2,), (9,)], "id long")
    )
    assert collect_sorted(remaining_df.groupBy("id").count()) == [
        (None, 249_995),
        (0, 1),
    ]
