"""Tests for longest-processing-time (LPT) sharding against a sequential greedy reference."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spoolhouse.llm.sharding import (
    assign_shards,
    allocate_groups_to_shards,
    write_shards,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted


def reference_shard_loads(sizes, shard_count: int) -> list[int]:
    loads = [0] * shard_count
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def shard_by_text(documents_df, shard_count: int):
    return assign_shards(
        documents_df, shard_count, F.col("text"), F.octet_length("text")
    )


def assert_valid_shards(rows, shard_count: int) -> None:
    shards_by_text = defaultdict(set)
    group_sizes = Counter()
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for row in rows:
        size = len((row.text or "").encode())
        shards_by_text[row.text].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
        group_sizes[row.text] += size
        loads[row.shard] += size
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert [loads[shard] for shard in range(shard_count)] == reference_shard_loads(
        group_sizes.values(), shard_count
    )


@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 80), max_size=8),
    st.integers(1, 7),
)
def test_batch_allocation_matches_sequential_loads(histogram, shard_count):
    largest_first = sorted(histogram.items(), reverse=True)
    loads = [0] * shard_count
    for (size, count), groups_per_shard in zip(
        largest_first, allocate_groups_to_shards(largest_first, shard_count)
    ):
        assert sum(groups_per_shard) == count
        loads = [
            load + size * group_count
            for load, group_count in zip(loads, groups_per_shard)
        ]
    assert loads == reference_shard_loads(Counter(histogram).elements(), shard_count)


def test_sharding_with_hot_keys_and_ties_is_independent_of_row_order_and_partitioning(
    frame, tiny_hot_keys
):
    rng = random.Random(1)
    texts = ["hot"] * 200 + [f"{n:05}" for n in range(200)]
    rows = list(enumerate(texts + ["x" * rng.randint(1, 90) for _ in range(200)]))
    sharded_rows = shard_by_text(frame(rows, DOCUMENT_SCHEMA), 5).collect()
    assert_valid_shards(sharded_rows, 5)
    assert collect_sorted(
        shard_by_text(frame(rows[::-1], DOCUMENT_SCHEMA).repartition(3), 5)
    ) == sort_rows(sharded_rows)


def test_edge_case_rows_keep_their_columns_and_are_written_by_shard(
    spark, frame, tmp_path
):
    sharded_df = shard_by_text(
        with_conflicting_columns(frame, make_edge_case_rows()), 3
    )
    assert sharded_df.columns[2:] == [
        *(name for name in CONFLICTING_COLUMNS if name != "slot"),
        "shard",
        "slot",
    ]
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(written_df, "doc_id", "text") == sort_rows(
        make_edge_case_rows()
    )
    assert_valid_shards(written_df.collect(), 3)


def test_handles_empty_input_and_rejects_zero_shards(frame):
    assert shard_by_text(frame([], DOCUMENT_SCHEMA), 4).collect() == []
    with pytest.raises(ValueError):
        shard_by_text(frame([], DOCUMENT_SCHEMA), 0)
