"""Tests for isolating hot keys and repartitioning the remaining rows by key."""

import pytest
from pyspark.sql import functions as F

from spoolhouse.operators.partitions import repartition_by_key, split_hot_keys
from tests.support import collect_sorted

ROW_COUNT = 120_000


@pytest.mark.parametrize("hot_key", [-1, None])
def test_hot_key_is_isolated_and_remaining_rows_are_partitioned_evenly(spark, hot_key):
    key = F.when(F.col("id") % 5 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    split = split_hot_keys(
        spark.range(ROW_COUNT, numPartitions=4).select(key.alias("key")), ["key"]
    )
    assert collect_sorted(split.hot.groupBy("key").count()) == [
        (hot_key, ROW_COUNT // 5)
    ]
    assert split.estimated_hot_rows == pytest.approx(ROW_COUNT / 5, rel=0.2)

    partition_counts_df = (
        repartition_by_key(split.ordinary, ["key"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == ROW_COUNT - ROW_COUNT // 5
    assert max(sizes) < ROW_COUNT / 16


def test_detects_all_hot_keys_of_about_one_partition_in_size(spark):
    df = spark.range(16_000, numPartitions=4).selectExpr(
        "IF(id < 8000, id % 8, id) AS key"
    )
    assert collect_sorted(split_hot_keys(df, ["key"]).hot.distinct()) == [
        (key,) for key in range(8)
    ]
