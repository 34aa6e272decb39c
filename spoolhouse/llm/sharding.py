"""Size-balanced sharding that keeps groups together, using longest-processing-time scheduling.

Groups are assigned, largest first, to the least loaded shard. Groups of the same size are
interchangeable, so the heap-based scheduler needs only a histogram of group sizes and returns a
quota per size and shard. Spark then ranks the groups of each size and assigns them by quota. The
resulting loads are identical to scheduling the groups one by one. The distinct sizes sum to at most
the total size T, so there are fewer than sqrt(2 T) + 1 of them, regardless of the number of groups.
"""

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolhouse.functions.identifiers import column
from spoolhouse.llm.arrays import list_array
from spoolhouse.llm.frames import add_row_number_per_key, store
from spoolhouse.operators.joins import salted_join
from spoolhouse.sources.scratch import ScratchFolder


def assign_shards(
    df: DataFrame,
    shard_count: int,
    group_key: Column,
    size: Column,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row number within the shard.

    Rows with the same ``group_key`` share a shard; null keys form one group. A null or negative
    ``size`` counts as 0. Shard loads differ by at most the size of the largest group. Ties in load
    go to the lowest shard number. Slots are ordered by a hash of the id, and duplicate rows each
    get their own slot. Both columns are independent of input order and partitioning. Existing
    columns with the same names are overwritten, and empty input produces empty output.

    Entire rows are shuffled, so pass only the columns that you need.
    """
    if shard_count < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = df.select(
        F.struct(*map(column, df.columns)).alias("row"),
        column(id_column).alias("id"),
        F.unhex(F.sha2(F.to_json(F.struct(group_key.alias("group"))), 256)).alias(
            "group"
        ),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    )
    with ScratchFolder(df.sparkSession, "sharding") as scratch:
        members, row_count, _ = store(keyed_df, scratch)
        group_shards = _assign_group_shards(members, shard_count, scratch)
        assigned_df = salted_join(members, group_shards, ["group"], row_count=row_count)
        assigned_df = store(assigned_df.select("row", "id", "group", "shard")).rows
    numbered_df = add_row_number_per_key(assigned_df, "shard", ["id", "group"], "slot")
    passthrough_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return numbered_df.select(
        *[F.col("row")[name].alias(name) for name in passthrough_columns],
        "shard",
        "slot"
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, with each file holding an ascending range of slots."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def allocate_groups_to_shards(
    size_counts: Iterable[tuple[int, int]], shard_count: int
) -> Iterator[list[int]]:
    """Yield per-shard group quotas for each ``(size, group count)``, given in descending size."""
    heap = [(0, shard) for shard in range(shard_count)]
    max_entry = heap[-1]
    for size, remaining in size_counts:
        quotas = [0] * shard_count
        while remaining:
            load, shard = heap[0]
            if remaining >= shard_count and (
                size == 0 or (load + size, shard) > max_entry
            ):
                # Assignment is round-robin from here, so allocate all full rounds at once.
                rounds, remaining = divmod(remaining, shard_count)
                quotas = [count + rounds for count in quotas]
                heap = [(load + rounds * size, shard) for load, shard in heap]
                max_entry = max(heap)
            else:
                heapq.heapreplace(heap, (load + size, shard))
                max_entry = max(max_entry, (load + size, shard))
                quotas[shard] += 1
                remaining -= 1
        yield quotas


def _assign_group_shards(
    members: DataFrame, shard_count: int, scratch: ScratchFolder
) -> DataFrame:
    """Assign each group to a shard and return ``(group, shard)`` rows."""
    group_sizes = members.groupBy("group").agg(F.sum("size").alias("size"))
    groups, group_count, _ = store(group_sizes, scratch)
    histogram = (
        groups.groupBy("size").count().toArrow().sort_by([("size", "descending")])
    )
    sizes = histogram["size"]
    counts = histogram["count"]
    quotas = allocate_groups_to_shards(
        zip(sizes.to_pylist(), counts.to_pylist()), shard_count
    )
    ends = np.fromiter(quotas, (np.int64, (shard_count,)), len(sizes)).cumsum(axis=1)
    quota_columns = {
        "size": sizes,
        "ends": list_array(ends.ravel(), np.arange(len(ends) + 1) * shard_count),
    }
    quotas_df = members.sparkSession.createDataFrame(
        pa.table(quota_columns), "size long, ends array<long>"
    )

    ranked_df = add_row_number_per_key(groups, "size", ["group"], "rank")
    shard = F.size(F.filter("ends", lambda end: end <= F.col("rank")))
    joined_df = salted_join(
        ranked_df, quotas_df, ["size"], like=groups, row_count=group_count
    )
    return joined_df.select("group", shard.alias("shard"))
