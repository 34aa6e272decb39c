"""Ledger-style aggregation over changing records.

Each change emits signed postings that add the record's new state and retract its old one. Running
sums of the postings give point-in-time totals without cross joining records and periods.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spoolhouse.operators.dedupe import latest_per_key
from spoolhouse.operators.partitions import repartition_by_key, split_hot_keys


def build_postings(
    df: DataFrame, new_state: Column, old_state: Column, *keep_cols: str
) -> DataFrame:
    """Emit a row per non-null state with ``keep_cols``, ``sign`` (new 1, old -1) and its fields."""
    signed_states = F.array(
        F.struct(F.lit(1).alias("sign"), new_state.alias("_state")),
        F.struct(F.lit(-1).alias("sign"), old_state.alias("_state")),
    )
    postings_df = df.select(*keep_cols, F.inline(signed_states)).where(
        F.isnotnull("_state")
    )
    return postings_df.select(*keep_cols, "sign", "_state.*")


def repartition_versions(
    versions: DataFrame, keys: Sequence[str], order_by: Sequence[str], period_col: str
) -> DataFrame:
    """Repartition ``versions``, a plain scan, so :func:`build_period_postings` needs one shuffle.

    Otherwise that function shuffles one row per key and period twice. If that is cheaper than
    shuffling all versions once, the input is returned unchanged. Hot keys are reduced to their
    latest version per period before repartitioning.
    """
    key_period_count = F.approx_count_distinct(F.xxhash64(*keys, period_col))
    row_count, reduced_count = versions.agg(F.count("*"), key_period_count).first()
    split = split_hot_keys(versions, keys, row_count)
    if row_count - split.estimated_hot_rows > 2 * reduced_count:
        return versions
    latest_hot_df = latest_per_key(split.hot, [*keys, period_col], order_by)
    return repartition_by_key(split.ordinary.unionByName(latest_hot_df), keys)


def build_period_postings(
    versions: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    period_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Build postings of ``value_cols`` for each period in which a key gets a newer version.

    Versions are first reduced to one per key and period, so even a hot key's window holds no more
    rows than there are periods. Late-arriving stale versions produce no postings.
    """
    latest_version = F.max(F.struct(*order_by, F.struct(*value_cols).alias("state")))
    prior_periods = (
        Window.partitionBy(*keys)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    changes_df = (
        versions.groupBy(*keys, period_col)
        .agg(latest_version.alias("new"))
        .withColumn("old", F.max("new").over(prior_periods))
        .where(F.isnull("old") | (F.col("new") > F.col("old")))
    )
    return build_postings(
        changes_df, F.col("new.state"), F.col("old.state"), period_col
    )


def running_total(
    amount_col: str, group_cols: Sequence[str], period_col: str
) -> Column:
    """Return the cumulative sum through the row's period. Expects one row per group and period."""
    window = Window.partitionBy(*group_cols).orderBy(period_col)
    return F.sum(amount_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
