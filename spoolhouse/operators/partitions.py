"""Repartition by key once so that several steps can reuse the same shuffle."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_ROWS_OF_HOT_KEY = 500

_TASK_SHARE_OF_HOT_KEY = 0.25
_SAMPLES_PER_HOT_KEY = 20


class HotKeySplit(NamedTuple):
    """A DataFrame split into hot-key rows, which would cause skew, and all other rows."""

    hot: DataFrame
    ordinary: DataFrame
    estimated_hot_rows: float


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> HotKeySplit:
    """Use a sample to split off the keys that would cause skew in :func:`repartition_by_key`.

    ``rows`` should be a plain scan. All rows of a key, null or not, go to the same side, so
    sampling affects only task balance. The sample is counted on the executors, and only hot keys
    are collected. If there are none, Spark prunes the hot side and its dependents from the plan.
    """
    total_rows = rows.count() if row_count is None else row_count
    hot_threshold = max(
        _TASK_SHARE_OF_HOT_KEY * total_rows / _task_count(rows), MIN_ROWS_OF_HOT_KEY
    )
    key_hash = F.xxhash64(*keys)
    fraction = _SAMPLES_PER_HOT_KEY / hot_threshold
    counts_df = (
        rows.select(key_hash.alias("key"))
        .sample(fraction=fraction, seed=1)
        .groupBy("key")
        .count()
    )
    hot_counts = dict(counts_df.where(F.col("count") >= _SAMPLES_PER_HOT_KEY).collect())
    is_hot = key_hash.isin(list(hot_counts))
    return HotKeySplit(
        rows.where(is_hot), rows.where(~is_hot), sum(hot_counts.values()) / fraction
    )


def repartition_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash partition by key so that per-key aggregations and windows need no further shuffle.

    Hot keys must already have been split off or reduced.
    """
    return rows.repartition(_task_count(rows), *keys)


def _task_count(rows: DataFrame) -> int:
    """Return twice the session's shuffle partitions, because the rows are not pre-aggregated."""
    return 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
